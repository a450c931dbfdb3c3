"""URL expressions built only from Spark Column functions.

Everything here stays inside the JVM (and whole-stage code generation):
URLs are split with the regular expression of RFC 3986 appendix B, query
strings become ordered arrays of ``struct<key, value>`` (a map would reject
repeated and null keys), and encoding follows the form encoding of
``application/x-www-form-urlencoded`` as Python's ``urlencode`` writes it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# RFC 3986 appendix B: scheme, authority, path, query, fragment.
URL_PATTERN = r"^(([^:/?#]+):)?(//([^/?#]*))?([^?#]*)(\?([^#]*))?(#(.*))?"
# Path split into the path proper and the parameters of its last segment.
PATH_PARAMS_PATTERN = r"^((?:.*/)?[^/;]*)(?:;(.*))?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _group(c: Column, i: int) -> Column:
    return F.regexp_extract(c, URL_PATTERN, i)


def url_parts(url) -> Column:
    """``struct<scheme, netloc, path, params, query, fragment>``; '' for absent parts."""
    u = _col(url)
    full_path = _group(u, 5)
    return F.when(u.isNotNull(), F.struct(
        _group(u, 2).alias("scheme"),
        _group(u, 4).alias("netloc"),
        F.regexp_extract(full_path, PATH_PARAMS_PATTERN, 1).alias("path"),
        F.regexp_extract(full_path, PATH_PARAMS_PATTERN, 2).alias("params"),
        _group(u, 7).alias("query"),
        _group(u, 9).alias("fragment"),
    ))


# Scheme (optional), then '//' and the authority's host, without user info or port.
HOST_PATTERN = r"^(?:[^:/?#]+:)?//(?:[^@/?#]*@)?(\[[^\]/?#]*\]|[^:/?#]*)"


def url_host(url) -> Column:
    """Host of a URL with an authority, lower-cased, without user info or port; null if none."""
    return F.nullif(F.lower(F.regexp_extract(_col(url), HOST_PATTERN, 1)), F.lit(""))


def url_origin(url) -> Column:
    """``scheme://host`` lower-cased, or null for URLs without a host."""
    scheme = F.lower(_group(_col(url), 2))
    host = url_host(url)
    return F.when((scheme != "") & host.isNotNull(), F.concat(scheme, F.lit("://"), host))


def is_absolute_http(url) -> Column:
    u = _col(url)
    return (F.coalesce(u.rlike(r"^(?i)https?://[^/?#]+"), F.lit(False))) & url_host(u).isNotNull()


def percent_decode(c) -> Column:
    """Decode %XX escapes and '+' as space; escapes that are not valid stay as text."""
    return F.url_decode(F.regexp_replace(_col(c), r"%(?![0-9A-Fa-f]{2})", "%25"))


def form_encode(c) -> Column:
    """Percent-encode UTF-8 bytes except letters, digits and ``_.-~``; space becomes '+'."""
    enc = F.url_encode(_col(c))
    return F.replace(F.replace(enc, F.lit("*"), F.lit("%2A")), F.lit("%7E"), F.lit("~"))


def query_pairs(query) -> Column:
    """Ordered ``array<struct<key, value>>`` of a query string, percent-decoded.

    Empty pieces are skipped; a piece without '=' has a null value.
    """
    pieces = F.filter(F.split(_col(query), "&"), lambda p: p != "")
    return F.transform(pieces, lambda p: F.struct(
        percent_decode(F.substring_index(p, "=", 1)).alias("key"),
        F.when(F.instr(p, "=") > 0,
               percent_decode(F.substring(p, F.instr(p, "=") + 1, F.length(p)))).alias("value"),
    ))


def encode_pairs(pairs) -> Column:
    """``key=value`` pairs joined by '&', form-encoded (Python ``urlencode``)."""
    return F.array_join(
        F.transform(_col(pairs), lambda p: F.concat(form_encode(p["key"]), F.lit("="),
                                                    form_encode(p["value"]))),
        "&",
    )


def build_url(scheme, netloc, path, params, query, fragment) -> Column:
    """Inverse of :func:`url_parts`: drop each separator whose part is empty."""
    def opt(sep, part):
        return F.when(part != "", F.concat(F.lit(sep), part)).otherwise(F.lit(""))

    authority = F.when(netloc != "", F.concat(
        F.lit("//"), netloc,
        F.when((path != "") & ~path.startswith("/"), F.lit("/")).otherwise(F.lit("")),
    )).otherwise(F.lit(""))
    return F.concat(
        F.when(scheme != "", F.concat(scheme, F.lit(":"))).otherwise(F.lit("")),
        authority, path, opt(";", params), opt("?", query), opt("#", fragment),
    )


def _drop_temp(df: DataFrame, prefix: str) -> DataFrame:
    return df.drop(*[c for c in df.columns if c.startswith(prefix)])


def with_parts(df: DataFrame, url_col: str, out: str) -> DataFrame:
    """Add the :func:`url_parts` struct of ``url_col`` as column ``out``.

    Staging the parts in a column lets later expressions refer to them by
    name, so the splitting regular expressions run once per row.
    """
    return df.withColumn(out, url_parts(F.col(url_col)))


def _rebuild(parts: str, query) -> Column:
    p = F.col(parts)
    return build_url(p["scheme"], p["netloc"], p["path"], p["params"], query, p["fragment"])


def with_query(df: DataFrame, url_col: str, query: Column, out: str) -> DataFrame:
    """Add ``out``: the URL with its query replaced by ``query`` ('?' omitted when empty)."""
    d = with_parts(df, url_col, "__wq_p").withColumn("__wq_q", query)
    d = d.withColumn(out, _rebuild("__wq_p", F.col("__wq_q")))
    return _drop_temp(d, "__wq_")


def merge_query(df: DataFrame, url_col: str, overrides: list[tuple[str, str]] | Column,
                out: str) -> DataFrame:
    """Add ``out``: the URL with query parameters overwritten or added, the rest kept.

    Pairs without '=' or with a blank value are dropped; repeated keys are
    grouped at the position of their first appearance. Each override keeps
    the position of an existing key and gets its single value; new keys are
    appended in the order given.
    """
    if isinstance(overrides, Column):
        ov = overrides
    else:
        ov = F.array(*[F.struct(F.lit(k).alias("key"), F.lit(v).alias("value"))
                       for k, v in overrides])
    d = with_parts(df, url_col, "__mq_p").withColumn("__mq_ov", ov)
    raw = F.filter(F.split(F.col("__mq_p")["query"], "&"), lambda s: (F.instr(s, "=") > 0)
                   & (F.substring(s, F.instr(s, "=") + 1, F.length(s)) != ""))
    d = d.withColumn("__mq_pairs", query_pairs(F.array_join(raw, "&")))
    d = d.withColumn("__mq_keys", F.array_distinct(F.transform("__mq_pairs", lambda q: q["key"])))
    ov_c, pairs, keys = F.col("__mq_ov"), F.col("__mq_pairs"), F.col("__mq_keys")
    ov_keys = F.transform(ov_c, lambda o: o["key"])
    grouped = F.flatten(F.transform(keys, lambda k: F.when(
        F.array_contains(ov_keys, k), F.filter(ov_c, lambda o: o["key"] == k)
    ).otherwise(F.filter(pairs, lambda q: q["key"] == k))))
    merged = F.concat(grouped, F.filter(ov_c, lambda o: ~F.array_contains(keys, o["key"])))
    d = d.withColumn("__mq_q", encode_pairs(merged))
    d = d.withColumn(out, _rebuild("__mq_p", F.col("__mq_q")))
    return _drop_temp(d, "__mq_")


def url_key(url) -> Column:
    """Canonical request key.

    Scheme and host are lower-cased, the fragment is dropped and the query
    pieces are sorted by key, then value (an empty query equals none);
    everything else stays as written. Each part is referenced once, so the
    expression stays small wherever the key is used.
    """
    u = _col(url)
    authority = _group(u, 3)
    prefix = F.regexp_extract(authority, r"^(//(?:[^@]*@)?)", 1)
    hostport = F.lower(F.regexp_replace(authority, r"^//(?:[^@]*@)?", ""))
    pieces = F.filter(F.split(_group(u, 7), "&"), lambda s: s != "")
    ordered = F.transform(
        F.array_sort(F.transform(pieces, lambda s: F.struct(
            F.substring_index(s, "=", 1).alias("k"),
            F.when(F.instr(s, "=") > 0, F.substring(s, F.instr(s, "=") + 1, F.length(s))).alias("v"),
            s.alias("s"),
        ))),
        lambda x: x["s"],
    )
    query = F.regexp_replace(F.concat(F.lit("?"), F.array_join(ordered, "&")), r"^\?$", "")
    return F.concat(F.lower(_group(u, 1)), prefix, hostport, _group(u, 5), query)


def _remove_dot_segments(path: Column) -> Column:
    """An absolute path without ``.`` and ``..`` segments (RFC 3986 5.2.4), however many it has."""
    segments = F.split(path, "/")
    kept = F.aggregate(
        F.slice(segments, F.lit(2), F.size(segments)), F.array().cast("array<string>"),
        lambda done, s: F.when(s == "..", F.slice(done, F.lit(1), F.greatest(F.size(done) - 1, F.lit(0))))
        .when(s == ".", done).otherwise(F.concat(done, F.array(s))))
    ends_in_dots = path.rlike(r"/\.\.?$")
    return F.concat(F.lit("/"), F.array_join(F.when(ends_in_dots, F.concat(kept, F.array(F.lit("")))).otherwise(kept), "/"))


def resolve_url(df: DataFrame, base_col: str, ref_col: str, out: str) -> DataFrame:
    """Add ``out``: ``ref_col`` resolved against the absolute URL ``base_col`` (RFC 3986 5.2)."""
    groups = {"scheme": 2, "auth": 3, "netloc": 4, "path": 5, "qdef": 6, "query": 7, "fdef": 8}
    d = df.withColumn("__ru_b", F.struct(*[_group(F.col(base_col), i).alias(k) for k, i in groups.items()]))
    d = d.withColumn("__ru_r", F.struct(*[_group(F.col(ref_col), i).alias(k) for k, i in groups.items()]))
    b, r = F.col("__ru_b"), F.col("__ru_r")
    r_query = F.when(r["qdef"] != "", r["qdef"]).otherwise(F.lit(""))
    r_frag = F.when(r["fdef"] != "", r["fdef"]).otherwise(F.lit(""))
    base_root = F.concat(b["scheme"], F.lit("://"), b["netloc"])
    merged_dir = F.when((b["netloc"] != "") & (b["path"] == ""), F.lit("/")).otherwise(
        F.regexp_extract(b["path"], r"^(.*/)?", 1))
    relative = F.when(
        r["path"] == "",
        F.concat(base_root, b["path"],
                 F.when(r["qdef"] != "", r["qdef"]).when(b["qdef"] != "", F.concat(F.lit("?"), b["query"]))
                 .otherwise(F.lit("")),
                 r_frag),
    ).when(
        r["path"].startswith("/"),
        F.concat(base_root, _remove_dot_segments(r["path"]), r_query, r_frag),
    ).otherwise(
        F.concat(base_root, _remove_dot_segments(F.concat(merged_dir, r["path"])), r_query, r_frag)
    )
    ref = F.col(ref_col)
    resolved = (F.when(ref.isNull(), F.lit(None))
                .when(r["scheme"] != "", ref)
                .when(r["auth"] != "", F.concat(b["scheme"], F.lit(":"), ref))
                .otherwise(relative))
    return _drop_temp(d.withColumn(out, resolved), "__ru_")
