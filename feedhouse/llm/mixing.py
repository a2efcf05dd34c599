"""Mix sources to target weights by pivotal dependent rounding, using only DataFrame operations.

A source's target gives each of its documents a fractional copy count. The integer part is always
included. To round the fractional parts, documents are paired and mass, measured in words, is
randomly transferred until one of the two rounds to zero or one copy. The other carries over to the
next pair, and each group's remaining document moves to the next level of a reduction tree. Every
transfer is unbiased and preserves total mass, so a source deviates from its target only by the
rounding error of one document (Deville and Tillé, "Unequal probability sampling without
replacement through a splitting method", 1998).
"""

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_repeat,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_count,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    try_divide,
    when,
    xxhash64,
)

from feedhouse.llm.corpus import Store, document_key, sanitize_text, workspace
from feedhouse.sources.scratch import materialize

_WORD = r"[^\x20\x09-\x0D]+"


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
    fan_in: int = 512,
) -> DataFrame:
    """Compute how many copies of each document to include. Sizes and targets are word counts.

    A budget of ``share`` of all words is allocated to sources by ``weights`` (``source``,
    ``weight``). Each target is capped at ``max_copies`` times the source's size, and the excess is
    redistributed to the other sources. Returns one row per input row with ``doc_id``, ``source``,
    ``size``, ``source_size``, ``target``, ``copies`` and ``key``. The plan is deterministic for the
    same rows and seed, regardless of partitioning. Each node of the reduction tree combines about
    ``fan_in`` documents, so a large source is never collected into one task.

    A null source is treated like any other. Sources without a positive weight get no copies, and
    multiple weights for a source are summed. Text that is null or has no words gets size 0 and no
    copies. Rows with null ids and duplicate rows count as separate documents. Empty input produces
    empty output, and other columns are ignored.
    """
    if fan_in < 2:
        raise ValueError("a node of the tree must combine at least 2 documents")
    with workspace(documents.sparkSession) as store:
        doc_sizes = store(_with_size_and_sample_key(documents, seed))
        sources = store(
            _with_targets(
                store(_source_sizes_and_weights(doc_sizes, weights)), share, max_copies
            )
        )
        sampling_rate = coalesce(try_divide("target", "source_size"), lit(0.0))
        rows = store(
            doc_sizes.join(sources, "origin").withColumns(
                {
                    "whole": when(col("size") > 0, floor(sampling_rate)).otherwise(0),
                    "fraction": sampling_rate - floor(sampling_rate),
                    "long": col("size") * col("documents") > col("source_size"),
                }
            )
        )
        # Rounding a long document at the root would cause a large error. Round documents longer
        # than their source's mean first, then compensate for the error with the short ones.
        sampled_long = store(_pivotal_round(rows.filter("long"), fan_in, store))
        fractions = store(_residual_fractions(rows, sampled_long))
        short_rows = rows.filter("NOT long AND fraction > 0").drop("fraction")
        sampled_short = _pivotal_round(
            short_rows.join(fractions, "origin"), fan_in, store
        )
        sampled = sampled_long.union(sampled_short).withColumn("won", lit(1))
        copies = col("whole") + coalesce("won", lit(0))
        return materialize(
            rows.join(sampled, "row", "left").select(
                "key.doc_id",
                "origin.source",
                "size",
                "source_size",
                "target",
                copies.cast("int").alias("copies"),
                "key",
            )
        )


def apply_mix(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each document by its copy count in ``plan``, with all columns unchanged.

    Rows with the same id, source and text are deduplicated to one representative before the join.
    """
    join_keys = ["key", "origin"]
    packed = documents.select(
        document_key(), _source_join_key(), struct("*").alias("row")
    )
    sampled = plan.filter("copies > 0").select("key", _source_join_key(), "copies")
    matched = packed.dropDuplicates(join_keys).join(sampled, join_keys)
    explode_copies = explode(array_repeat(lit(True), col("copies")))
    return matched.select("row", explode_copies).select("row.*")


def _source_join_key() -> Column:
    """Wrap ``source`` in a struct to make a null-safe join key."""
    return struct("source").alias("origin")


def _with_size_and_sample_key(documents: DataFrame, seed: int) -> DataFrame:
    """Assign each row an id, a word count and a sample key (``lot``) hashed from its content.

    Duplicate rows need distinct sample keys, so they are numbered using per-partition counts.
    """
    size = regexp_count(sanitize_text(), lit(_WORD)).cast("long").alias("size")
    running_count = F.sum("count").over(
        Window.partitionBy("key", "origin").orderBy("task")
    )
    return (
        documents.select(
            document_key(), _source_join_key(), size, spark_partition_id().alias("task")
        )
        .groupBy("key", "origin", "size", "task")
        .count()
        .withColumn("last", running_count)
        .withColumn("repeat", explode(sequence(col("last") - col("count") + 1, "last")))
        .select(
            monotonically_increasing_id().alias("row"),
            xxhash64("key", "origin", "repeat", lit(seed)).alias("lot"),
            "key",
            "origin",
            "size",
        )
    )


def _source_sizes_and_weights(doc_sizes: DataFrame, weights: DataFrame) -> DataFrame:
    weight = col("weight").cast("double")
    source_weights = (
        weights.filter((weight > 0) & (weight < float("inf")))
        .groupBy(struct("source").alias("origin"))
        .agg(F.sum(weight).alias("weight"))
    )
    return (
        doc_sizes.groupBy("origin")
        .agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
        .join(source_weights, "origin", "left")
        .fillna({"weight": 0.0})
    )


def _with_targets(sources: DataFrame, share: float, max_copies: int) -> DataFrame:
    """Add ``target`` by water-filling: raise words per unit weight until no new cap is reached."""
    weight = col("weight")
    cap = col("source_size") * float(max_copies)
    budget = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    words_per_weight, prev_num_capped = 0.0, None
    while True:
        is_capped = weight * words_per_weight >= cap
        num_capped, capped_words, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return sources.withColumn("target", least(weight * words_per_weight, cap))
        words_per_weight = max(
            words_per_weight, (budget - (capped_words or 0)) / uncapped_weight
        )
        prev_num_capped = num_capped


def _residual_fractions(rows: DataFrame, sampled_long: DataFrame) -> DataFrame:
    """Compute the sampling fraction of short documents that fills each source's residual target."""
    size = col("size")
    residual = col("target") - F.sum(size * (col("whole") + coalesce("won", lit(0))))
    fraction = try_divide(residual, F.sum(when(~col("long"), size)))
    return (
        rows.join(sampled_long.withColumn("won", lit(1)), "row", "left")
        .groupBy("origin", "target")
        .agg(least(fraction, lit(1.0)).alias("fraction"))
    )


def _pivotal_round(rows: DataFrame, fan_in: int, store: Store) -> DataFrame:
    """Return the ``row`` id of each document whose fraction is rounded up."""
    mass = col("fraction") * col("size")
    candidates = rows.filter(mass > 0).select(
        "origin",
        col("documents").alias("width"),
        struct("lot", "row", "size", mass.alias("mass")).alias("entrant"),
    )
    sampled_dfs = []
    for level in count():
        width = ceil(col("width") / fan_in)
        node_index = pmod(xxhash64("entrant.lot", lit(level)), width)
        # Group by a single struct so Spark cannot reuse an existing partitioning by source.
        node = struct("origin", width.alias("width"), node_index.alias("place"))
        nodes = store(
            candidates.groupBy(node.alias("node"))
            .agg(
                _pivotal_sampling_step(
                    sort_array(collect_list("entrant")), level
                ).alias("result")
            )
            .select("node.origin", "node.width", "result.*")
        )
        sampled_dfs.append(nodes.select(explode("won").alias("row")))
        roots = nodes.filter("width = 1 AND 2 * entrant.mass >= entrant.size")
        sampled_dfs.append(roots.select("entrant.row"))
        candidates = nodes.filter("width > 1").drop("won")
        if candidates.isEmpty():
            return reduce(DataFrame.union, sampled_dfs)


def _pivotal_sampling_step(candidates: Column, level: int) -> Column:
    """Reduce candidates pairwise to sampled row ids (``won``) and a carry-over (``entrant``)."""

    def merge_pair(acc: Column, candidate: Column) -> Column:
        carry = acc["entrant"]
        total_mass = carry["mass"] + candidate["mass"]
        max_mass = least(total_mass, carry["size"])
        min_mass = greatest(total_mass - candidate["size"], lit(0.0))
        uniform = (
            pmod(xxhash64(lit("pivot"), candidate["lot"], lit(level)), 2**53) / 2**53
        )

        def transfer(recipient: Column, donor: Column) -> Column:
            rounded_up = struct(
                array_append(acc["won"], recipient["row"]).alias("won"),
                donor.withField("mass", total_mass - recipient["size"]).alias(
                    "entrant"
                ),
            )
            fractional = acc.withField(
                "entrant", recipient.withField("mass", total_mass)
            )
            return when(total_mass >= recipient["size"], rounded_up).otherwise(
                fractional
            )

        carry_gains = uniform * (max_mass - min_mass) < carry["mass"] - min_mass
        return when(carry_gains, transfer(carry, candidate)).otherwise(
            transfer(candidate, carry)
        )

    initial = struct(
        array().cast("array<long>").alias("won"), candidates[0].alias("entrant")
    )
    return aggregate(F.slice(candidates, 2, F.size(candidates)), initial, merge_pair)
