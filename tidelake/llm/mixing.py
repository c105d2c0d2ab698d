"""Mix sources to target weights, with DataFrame operations only.

1. Compute each source's token target: its weighted share of all tokens, capped by an epoch limit.
2. Concatenate each source's documents in pseudo-random order and split them into fixed-size blocks.
3. Sample how many blocks each output shard takes from each source. The distribution is multinomial,
   conditioned on each source's total, so shards vary at random while the targets are met exactly.
4. Number each source's draws across the shards and map them to its blocks with a new permutation
   per epoch, so blocks are sampled without replacement within an epoch.
5. Join the slots to the blocks on source and block index.

Tokens are runs of characters other than ASCII whitespace. All randomness is hash-based, so reruns
and task retries are deterministic. The plan holds only counts and offsets; text is joined last.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    asc_nulls_last,
    call_function,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    flatten,
    greatest,
    inline,
    least,
    lit,
    pmod,
    regexp_count,
    regexp_extract_all,
    row_number,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tidelake.functions.columns import quoted
from tidelake.llm.corpus import document_key
from tidelake.operators.joins import lookup_join
from tidelake.operators.running import running_sum, with_running_aggregates
from tidelake.session import Scratch, checkpoint_to_parquet, get_shuffle_partitions

TOKEN_PATTERN = r"[^\x20\x09-\x0D]+"
_TOKEN_WITH_SPACE_PATTERN = rf"{TOKEN_PATTERN}[\x20\x09-\x0D]*"
_SHUFFLE_ROUNDS = 48


@dataclass(frozen=True)
class MixPlan:
    """A sampling and packing plan for a weighted mix of sources.

    ``sources`` holds each source's token count and target. ``layout`` holds each row's ``start``
    offset and ``size`` in its source's token stream. ``slots`` maps each ``slot`` of each ``shard``
    to a ``block`` and its ``length``; only the last block of a source's epoch can be partial.
    """

    docs: DataFrame
    sources: DataFrame
    layout: DataFrame
    slots: DataFrame
    block_tokens: int

    def usage(self) -> DataFrame:
        """Return ``doc_id``, ``size``, ``source_size``, ``target`` and tokens ``taken`` per input row."""
        token_counts = (
            self._pieces()
            .groupBy("source_no", "start", "size")
            .agg(F.sum("n").alias("n"))
        )
        doc_usage = lookup_join(
            self.layout, token_counts, ["source_no", "start", "size"]
        )
        return lookup_join(doc_usage, self.sources, "source_no").select(
            "doc.doc_id",
            "size",
            "source_size",
            "target",
            coalesce("n", lit(0)).alias("taken"),
        )

    def blocks(self) -> DataFrame:
        """Return the packed training sequences: ``shard``, ``slot``, ``source`` and a ``tokens`` array."""
        tokens = regexp_extract_all("row.text", lit(TOKEN_PATTERN), 0)
        spans = self._with_pieces().select(
            "source_no", "start", "pieces", tokens.alias("tokens")
        )
        spans = spans.select("source_no", "start", "tokens", inline("pieces"))
        span = struct(
            "start", F.slice("tokens", col("first") + 1, col("n")).alias("tokens")
        )
        packed = spans.groupBy("shard", "slot", "source_no").agg(
            flatten(sort_array(collect_list(span))["tokens"]).alias("tokens")
        )
        return lookup_join(packed, self.sources, "source_no").select(
            "shard", "slot", "source", "tokens"
        )

    def documents(self) -> DataFrame:
        """Return the sampled tokens in the input schema, one row per sampled document and epoch.

        Fully sampled documents are unchanged. If a source's last epoch samples only part of a
        document, ``text`` holds just the sampled tokens.
        """
        rows = self._with_pieces().withColumn(
            "epoch", explode(array_distinct("pieces.epoch"))
        )
        rows = rows.withColumn(
            "pieces", F.filter("pieces", lambda span: span.epoch == rows.epoch)
        )
        is_fully_sampled = aggregate("pieces.n", lit(0), lambda acc, n: acc + n) == col(
            "size"
        )
        tokens = regexp_extract_all("row.text", lit(_TOKEN_WITH_SPACE_PATTERN), 0)

        def build_excerpt(tokens: Column) -> Column:
            slices = transform(
                "pieces", lambda span: F.slice(tokens, span["first"] + 1, span.n)
            )
            return array_join(flatten(slices), "")

        # Bind the tokens to a lambda variable so the text is tokenised once, not once per span.
        excerpt = transform(array(tokens), build_excerpt)[0]
        text = when(is_fully_sampled, col("row.text")).otherwise(excerpt)
        return rows.select(col("row").withField("text", text).alias("row")).select(
            "row.*"
        )

    def _pieces(self) -> DataFrame:
        """Return the token span (offset ``first``, length ``n``) each slot takes from each layout row."""
        start = col("start")
        end = col("start") + col("size")
        block_ids = sequence(
            _div(start, self.block_tokens), _div(end - 1, self.block_tokens)
        )
        doc_blocks = self.layout.filter("size > 0").withColumn(
            "block", explode(block_ids)
        )
        block_start = col("block") * self.block_tokens
        span_start = greatest(start, block_start)
        span_end = least(end, block_start + col("length"))
        # Force a sort-merge join: Spark sizes the slots by the unexploded counts and would broadcast them.
        return (
            doc_blocks.join(self.slots.hint("merge"), ["source_no", "block"])
            .withColumns(
                {
                    "first": (span_start - start).cast("int"),
                    "n": (span_end - span_start).cast("int"),
                }
            )
            .filter("n > 0")
        )

    def _with_pieces(self) -> DataFrame:
        span = struct("epoch", "first", "n", "shard", "slot")
        spans_by_doc = (
            self._pieces()
            .groupBy("doc", "source_no", "start", "size")
            .agg(sort_array(collect_list(span)).alias("pieces"))
        )
        row = struct(*map(quoted, self.docs.columns)).alias("row")
        unique_docs = self.docs.select(document_key("source"), row).dropDuplicates(
            ["doc"]
        )
        return unique_docs.join(spans_by_doc, "doc")


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = 3,
    block_tokens: int = 2048,
    shard_blocks: int = 1024,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``share`` times the total token count, split by each ``source``'s ``weight``.

    Each source is capped at ``max_epochs`` epochs, and any shortfall is redistributed to the others
    by weight. Each source contributes its target, rounded to a whole token.

    Null is treated as a regular source, and sources without a positive weight contribute nothing.
    Null text has no tokens. Every input row counts, including duplicates and rows with a null id.
    An input with no tokens produces an empty mix.
    """
    token_count = coalesce(regexp_count("text", lit(TOKEN_PATTERN)), lit(0)).cast(
        "long"
    )
    with Scratch() as scratch:
        doc_sizes = scratch.table(
            docs.select(document_key("source"), "source", token_count.alias("size"))
        )
        targets = _compute_source_targets(doc_sizes, weights, share, max_epochs)
        sources = checkpoint_to_parquet(_with_block_allocation(targets, block_tokens))
        numbered = lookup_join(
            doc_sizes, sources.select("source", "source_no"), "source", nulls_match=True
        )
        shuffled = numbered.drop("source").withColumn(
            "draw", xxhash64(lit(seed), "doc")
        )
        aggregates = {"end": running_sum(col("size"))}
        offsets = with_running_aggregates(
            shuffled, "source_no", ["draw", "doc"], aggregates
        )
        layout = checkpoint_to_parquet(
            offsets.selectExpr("doc", "source_no", "end - size AS start", "size")
        )
    counts = checkpoint_to_parquet(_count_shard_blocks(sources, shard_blocks, seed))
    return MixPlan(
        docs,
        sources,
        layout,
        _assign_slots(counts, sources, block_tokens, seed),
        block_tokens,
    )


def permute_index(index: Column, size: Column, key: Column) -> Column:
    """Map ``index`` through a pseudo-random permutation of ``0 .. size - 1`` seeded by ``key``.

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway, 2012), which needs no sort: each round
    pairs up all indexes, and a hash bit shared by the pair decides whether they swap.
    """

    def apply_round(position: Column, round_no: Column) -> Column:
        partner = pmod(pmod(xxhash64(key, round_no), size) - position, size)
        return when(
            xxhash64(key, round_no, greatest(position, partner)) < 0, partner
        ).otherwise(position)

    return aggregate(
        sequence(lit(1), lit(_SHUFFLE_ROUNDS)), index.cast("long"), apply_round
    )


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Compute each source's token target. The unpartitioned windows see only one row per source.

    Uses water-filling: sources reach their cap in order of cap per unit weight. Each is evaluated
    as the first uncapped source, and the candidate with the most tokens per weight is the solution.
    """
    weights = weights.groupBy("source").agg(
        F.max(col("weight").cast("double")).alias("weight")
    )
    source_sizes = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = lookup_join(
        source_sizes, weights.filter("weight > 0"), "source", nulls_match=True
    )
    weight = col("weight")
    cap = col("source_size") * max_epochs
    global_window = Window.partitionBy()
    asc_window = Window.orderBy((cap / weight).asc_nulls_last(), "source")
    allocated = (
        F.sum(cap).over(asc_window.rowsBetween(Window.unboundedPreceding, 0)) - cap
    )
    desc_window = Window.orderBy((cap / weight).desc_nulls_first(), desc("source"))
    remaining_weight = F.sum(weight).over(
        desc_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    candidates = sources.withColumn(
        "level",
        (F.sum("source_size").over(global_window) * share - allocated)
        / remaining_weight,
    )
    target = least(cap, coalesce(weight * F.max("level").over(global_window), lit(0.0)))
    source_no = row_number().over(Window.orderBy(asc_nulls_last("source")))
    return candidates.select(
        "source", source_no.alias("source_no"), "source_size", target.alias("target")
    )


def _with_block_allocation(sources: DataFrame, block_tokens: int) -> DataFrame:
    """Add each source's available and sampled block counts and its range of global draw ids (tickets)."""
    size = greatest("source_size", lit(1))
    quota = F.round("target").cast("long")
    n_blocks = _div(size + block_tokens - 1, block_tokens)
    n_draws = _div(quota, size) * n_blocks + _div(
        quota % size + block_tokens - 1, block_tokens
    )
    return sources.withColumns(
        {
            "quota": quota,
            "n_blocks": n_blocks,
            "n_draws": n_draws,
            "first_ticket": F.sum(n_draws).over(Window.orderBy("source_no")) - n_draws,
            "n_tickets": F.sum(n_draws).over(Window.partitionBy()),
        }
    )


def _count_shard_blocks(sources: DataFrame, shard_blocks: int, seed: int) -> DataFrame:
    """Permute all draw ids, split them into shards, and ``count`` the blocks per shard and source."""
    last_ticket = col("first_ticket") + col("n_draws") - 1
    # Generate the ids in batches so that a large source is spread across many tasks.
    batches = (
        sources.filter("n_draws > 0")
        .withColumn(
            "bundle", explode(sequence("first_ticket", last_ticket, lit(shard_blocks)))
        )
        .repartition(get_shuffle_partitions(sources.sparkSession), "bundle")
    )
    batch_tickets = sequence(
        "bundle", least(last_ticket, col("bundle") + shard_blocks - 1)
    )
    position = permute_index(col("ticket"), col("n_tickets"), lit(seed))
    return (
        batches.withColumn("ticket", explode(batch_tickets))
        .select("source_no", _div(position, shard_blocks).alias("shard"))
        .groupBy("source_no", "shard")
        .count()
    )


def _assign_slots(
    counts: DataFrame, sources: DataFrame, block_tokens: int, seed: int
) -> DataFrame:
    offsets = with_running_aggregates(
        counts, "source_no", ["shard"], {"end": running_sum(col("count"))}
    )
    # Repartition before exploding, because the counts are far smaller than the slots they expand to.
    by_shard = lookup_join(offsets, sources, "source_no")
    draws = by_shard.repartition(
        get_shuffle_partitions(counts.sparkSession), "shard"
    ).withColumn("draw", explode(sequence(col("end") - col("count"), col("end") - 1)))
    size = col("source_size")
    epoch = _div(col("draw"), col("n_blocks"))
    index = col("draw") % col("n_blocks")
    # Permute only full blocks; a source's trailing partial block comes last in every epoch.
    n_full = _div(size, block_tokens)
    epoch_key = xxhash64(lit(seed), "source", epoch)
    remaining_tokens = least(size, col("quota") - epoch * size) - index * block_tokens
    shard_window = Window.partitionBy("shard").orderBy(
        xxhash64(lit(seed), "source_no", "draw"), "source_no", "draw"
    )
    return draws.select(
        "shard",
        (row_number().over(shard_window) - 1).alias("slot"),
        "source_no",
        epoch.alias("epoch"),
        when(index < n_full, permute_index(index, n_full, epoch_key))
        .otherwise(index)
        .alias("block"),
        least(remaining_tokens, lit(block_tokens)).alias("length"),
    )


def _div(dividend: Column, divisor: Column | int) -> Column:
    return call_function("div", dividend, lit(divisor))
