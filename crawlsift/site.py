"""Site profile of the game store: hosts, URL templates and page selectors.

The general operators take these values as arguments; this profile holds
the ones that describe the store and its community site.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from crawlsift.functions.html import Field

# Author block of a review card, relative to the card.
_AUTHOR = ".apphub_CardContentAuthorBlock .apphub_friend_block_container"


@dataclass(frozen=True)
class StoreSite:
    store_host: str = "store.gamebazaar.test"
    community_host: str = "community.gamebazaar.test"
    user_agent: str = "gamebazaar-crawler"
    default_per_page: int = 100
    default_language: str = "all"
    # query parameters merged into every store page link, in this order; snr is appended last
    store_params: tuple[tuple[str, str], ...] = (
        ("cc", "us"), ("l", "english"), ("category1", "998"), ("ndl", "1"),
        ("ignore_preferences", "1"),
    )
    redirect_statuses: tuple[int, ...] = (301, 302, 303, 307, 308)
    max_redirects: int = 20
    game_fields: dict[str, Field] = field(default_factory=lambda: {
        "app_id": Field("*[data-appid]", "attr", "data-appid"),
        "img_href": Field("#gameHeaderImageCtn img", "attr", "src"),
        "title": Field("#appHubAppName", "text"),
        "about": Field("#game_highlights .game_description_snippet", "html"),
        "description": Field("#game_area_description", "html"),
        "date_release": Field("#game_highlights .release_date .date", "text"),
        "products": Field("#game_area_purchase", "html"),
        "rating": Field("#userReviews .user_reviews_summary_row:last-child", "attr",
                        "data-tooltip-html"),
        "developer": Field(".summary#developers_list", "html", within="#game_highlights .dev_row"),
        "publisher": Field(".summary:not(#developers_list)", "html",
                           within="#game_highlights .dev_row"),
        "tags": Field("#glanceCtnResponsiveRight a.app_tag", "texts"),
    })
    card_selector: str = ".apphub_Card"
    card_fields: dict[str, Field] = field(default_factory=lambda: {
        "found_helpful": Field("div.found_helpful", "html"),
        "title": Field(".vote_header .title", "text"),
        "hours": Field(".vote_header .hours", "text"),
        "content": Field(".apphub_CardTextContent", "html"),
        "user_href": Field(f"{_AUTHOR} a", "attr", "href"),
        "products_in_account": Field(f"{_AUTHOR} .apphub_friend_block .apphub_CardContentMoreLink",
                                     "text"),
        "miniprofile": Field(f"{_AUTHOR} .apphub_friend_block", "attr", "data-miniprofile"),
    })
    form_selector: str = "form[id*='MoreContentForm']"
    token_field: Field = field(default_factory=lambda: Field(
        "#hidden_searchform_elements #search_snr_value", "attr", "value"))

    @property
    def store_root(self) -> str:
        return f"https://{self.store_host}"

    @property
    def community_root(self) -> str:
        return f"https://{self.community_host}"

    @property
    def landing_url(self) -> str:
        return (f"{self.store_root}/search/?category1=998&ndl=1&ignore_preferences=1"
                f"&cc=us&l=english")

    @property
    def search_url_format(self) -> str:
        """``format_string`` pattern of a search page: start, count, snr."""
        return (f"{self.store_root}/search/results/?query&start=%d&count=%d&category1=998&ndl=1"
                f"&ignore_preferences=1&sort_by=_ASC&snr=%s&infinite=1&l=english&cc=us")

    @property
    def review_url_format(self) -> str:
        """``format_string`` pattern of a game's first review page: app id, snr, language."""
        return f"{self.community_root}/app/%s/reviews/?snr=%s&filterLanguage=%s&l=english"

    @property
    def moved_app_pattern(self) -> str:
        host = self.community_host.replace(".", r"\.")
        return host + r"/app/\d+/?$"

    @property
    def review_repair_suffix(self) -> str:
        return "/reviews/?filterLanguage=all&l=english"

    @property
    def games_domains(self) -> tuple[str, ...]:
        return (self.store_host,)

    @property
    def reviews_domains(self) -> tuple[str, ...]:
        return (self.store_host, self.community_host)


DEFAULT_SITE = StoreSite()
