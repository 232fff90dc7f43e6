"""Allowing or blocking URLs by host and path rules, with built-in functions only."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    element_at,
    explode,
    length,
    lit,
    regexp_extract,
    reverse,
    size,
    split,
    struct,
)

from spendlab.llm.frames import wrap_input_columns, restore_input_columns
from spendlab.llm.sweep import find_matching_prefixes
from spendlab.llm.words import lower_ascii
from spendlab.operators.joins import lookup_join
from spendlab.sources.workspace import stage

VERDICTS = ("allow", "block")

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
# Neither a host nor a path can hold this character, so it parts the fields of a key.
_SEPARATOR = "#"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Add the ``host``, ``path``, deciding ``rule`` and ``verdict`` of each row's ``url``.

    A rule (``host``, ``path``, ``verdict``) fits its host and all subdomains, where the URL's path
    starts with its own. The longest fitting rule decides; on a tie the longer host does, and then
    'block'. Without one, ``rule`` is null and the verdict is ``default``. Rules without a host or
    a known verdict are ignored, and a null path fits all paths. There may be any number of rules.

    The host is what follows the first ``://`` up to ``/``, ``?`` or ``#``, with A to Z lowered.
    A null URL, or one without ``://``, has an empty host and path. Every row is kept, repeated or
    not, with its other columns; those with the four names above are replaced.
    """
    if default not in VERDICTS:
        raise ValueError(f"default must be one of {VERDICTS}, not {default!r}")
    url = coalesce("url", lit(""))
    host, path = (
        regexp_extract(url, _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    rows = wrap_input_columns(pages, host=lower_ascii(host), path=path)
    addresses = stage(rows.select("host", "path").distinct())
    decided = stage(_match_rules(addresses, stage(_normalize_rules(rules))))
    judged = lookup_join(rows, decided, ["host", "path"], "left").fillna(
        {"verdict": default}
    )
    return restore_input_columns(judged, "host", "path", "rule", "verdict")


def reversed_host(host: Column) -> Column:
    """Turn ``www.example.com`` into ``com.example.www.``, which its subdomains start with."""
    return concat(array_join(reverse(split(host, r"\.")), "."), lit("."))


def _normalize_rules(rules: DataFrame) -> DataFrame:
    plain = rules.select(lower_ascii(col("host")), coalesce("path", lit("")), "verdict")
    return (
        plain.toDF("host", "path", "verdict")
        .filter(col("verdict").isin(*VERDICTS) & (col("host") != ""))
        .filter(~concat("host", "path").contains(_SEPARATOR))
        .groupBy("host", "path")
        .agg(F.max("verdict").alias("verdict"))
    )


def _match_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Sweep once for the ruled domains above each address, then for their rules along its path.

    Sweeping paths separately keeps the stack short where one host has a great many rules. Keys
    end with the rest of the address, so that a popular host or path spreads over many ranges.
    """
    domain = reversed_host(col("host"))
    in_domains = find_matching_prefixes(
        addresses.select(
            _build_key(domain, "path"), struct("host", "path").alias("point")
        ),
        rules.select(_build_key(domain), domain.alias("value")).distinct(),
    ).select("point", explode("stack").alias("domain"))

    name = concat("host", "path")
    rank = [length(name).alias("length"), length("host").alias("host_length")]
    fitting = find_matching_prefixes(
        stage(in_domains).select(
            _build_key("domain", "point.path", "point.host"), "point"
        ),
        rules.select(
            _build_key(domain, "path"),
            struct(*rank, name.alias("rule"), "verdict").alias("value"),
        ),
    )
    return (
        fitting.filter(size("stack") > 0)
        .groupBy("point.host", "point.path")
        .agg(F.max(element_at("stack", -1)).alias("best"))
        .select("host", "path", "best.rule", "best.verdict")
    )


def _build_key(*fields: Column | str) -> Column:
    return concat_ws(_SEPARATOR, *fields).alias("key")
