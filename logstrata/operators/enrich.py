"""Enrich requests with IP block and user agent lookups."""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from logstrata.functions.addresses import MAX_IPV4, ipv4_number
from logstrata.operators.joins import LookupTable, salt, salted_join

# The address space is bucketed into cells of 2**bits addresses, at four resolutions.
_CELL_BITS = (4, 12, 20, 28)
_MOST_CELLS_PER_BLOCK = 16

MOST_INLINE_RULES = 200
_MARKER_KEY_LENGTH = 4


def with_ip_block(clients: DataFrame, blocks: DataFrame) -> DataFrame:
    """Add the columns of the narrowest matching IP block, given one row per ``client_ip``.

    Ties go to the lowest ``block_id``; unmatched addresses get nulls. The range join is rewritten
    as an equi-join: each block is indexed by the few cells it overlaps at a resolution suited to
    its width, and each address probes one cell per resolution.
    """
    attrs = [
        name
        for name in blocks.columns
        if name not in ("first_ip", "last_ip", "block_id")
    ]
    width = F.col("last_ip").cast("decimal(20,0)") - F.col("first_ip")
    start = F.greatest("first_ip", F.lit(0))
    end = F.least("last_ip", F.lit(MAX_IPV4))
    cell_sizes = [F.lit(2**bits).cast("long") for bits in _CELL_BITS]
    valid_sizes = (
        F.when(end - start < size * _MOST_CELLS_PER_BLOCK, size) for size in cell_sizes
    )

    def to_cell(address: Column) -> Column:
        return F.floor(address / F.col("_cell_size"))

    block_cells = (
        blocks.where(start <= end)
        .withColumn("_cell_size", F.coalesce(*valid_sizes))
        .withColumn("_cell", F.explode(F.sequence(to_cell(start), to_cell(end))))
    )
    probes = (
        clients.withColumn("_number", ipv4_number(F.col("client_ip")))
        .withColumn("_cell_size", F.explode(F.array(*cell_sizes)))
        .withColumn("_cell", to_cell(F.col("_number")))
    )
    in_block = F.col("_number").between(F.col("first_ip"), F.col("last_ip"))
    return (
        LookupTable.scanned(block_cells)
        .join_to(probes, ["_cell_size", "_cell"], salt("client_ip"), "left")
        .groupBy(clients.columns)
        .agg(
            F.min(F.when(in_block, F.struct(width, "block_id", *attrs))).alias("_block")
        )
        .select(*clients.columns, *(f"_block.{name}" for name in attrs))
    )


def with_agent_family(rows: DataFrame, rules: DataFrame, salt_col: str) -> DataFrame:
    """Add ``agent_family`` and ``is_bot`` from the first rule whose marker is in ``user_agent``.

    Matching is case-insensitive. Unmatched rows get the family ``Unknown`` and a null ``is_bot``.
    Small rule sets are inlined as a single expression; larger ones are joined.
    """
    normalized_rules = rules.withColumn("marker", F.lower("marker"))
    collected_rules = normalized_rules.orderBy("rule_id").take(MOST_INLINE_RULES + 1)
    if 0 < len(collected_rules) <= MOST_INLINE_RULES:
        matched = _match_inline(rows, collected_rules)
    else:
        matched = _match_by_join(rows, normalized_rules, salt_col)
    return matched.select(
        *rows.columns,
        F.coalesce("_rule.agent_family", F.lit("Unknown")).alias("agent_family"),
        "_rule.is_bot",
    )


def _match_inline(rows: DataFrame, rules: list[Row]) -> DataFrame:
    def match_rule(rule: Row) -> Column:
        fields = (F.lit(rule[name]).alias(name) for name in ("agent_family", "is_bot"))
        return F.when(F.col("_agent").contains(rule.marker), F.struct(*fields))

    agents = rows.withColumn("_agent", F.lower("user_agent"))
    return agents.withColumn("_rule", F.coalesce(*map(match_rule, rules)))


def _match_by_join(rows: DataFrame, rules: DataFrame, salt_col: str) -> DataFrame:
    """Match rules by joining the n-grams of each distinct user agent to marker prefixes."""
    keyed_rules = rules.withColumn(
        "_piece", F.substring("marker", 1, _MARKER_KEY_LENGTH)
    )
    prefix_lengths = keyed_rules.agg(F.collect_set(F.length("_piece"))).first()[0]
    starts = F.sequence(F.lit(1), F.greatest(F.length("_agent"), F.lit(1)))
    ngrams = F.transform(starts, lambda start: F.substr("_agent", start, "_length"))
    probes = (
        rows.select("user_agent")
        .distinct()
        .withColumn("_agent", F.lower("user_agent"))
        .withColumn("_length", F.explode(F.lit(prefix_lengths).cast("array<int>")))
        .withColumn("_piece", F.explode(F.array_distinct(ngrams)))
    )
    matches = (
        LookupTable.scanned(keyed_rules)
        .join_to(probes, ["_piece"], salt("user_agent"))
        .where(F.col("_agent").contains(F.col("marker")))
        .groupBy("user_agent")
        .agg(F.min(F.struct("rule_id", "agent_family", "is_bot")).alias("_rule"))
    )
    return salted_join(rows, matches, ["user_agent"], salt(salt_col), "left")
