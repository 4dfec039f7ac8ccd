"""How the sources of a language differ in the words that they use.

Two sources are compared by the sum of a term's divergence over all terms of
their language, whether a source uses a term or not. Most terms occur in few
sources, so each pair starts from the sum for terms that neither uses. Terms
that one of the two uses are added by how often the source has them. The rest
depends on both counts at once and comes from a frequent-pattern tree: a term's
row lists the sources that use it in order, with their counts, and rows that
begin alike share a path. A node and each of its ancestors make one correction
for all the terms below the node.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadflow.llm.joins import BROADCAST_ROWS
from roadflow.llm.word_hashes import lower_case, slices, span_hashes, text_bytes, word_spans
from roadflow.session import work_dir

#: Documents of a language that a term must occur in to be compared.
LEAST_DOCUMENTS = 3
#: Terms reported for a source, those that it favours most.
TOP_TERMS = 200
#: Shares of a term in all terms are whole numbers of this part.
WHOLE = 1_000_000_000

NOT_LETTERS = bytes(b for b in range(128) if not chr(b).isalpha())
#: Nodes with their ancestors that are compared at once.
CORRECTIONS = 1 << 20

COUNTS = "lang string, source string, term string, n long, documents long"
CORRECTED = "lang string, source string, item string, value long"


def _codes(values: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """A number for each value, and the values that they stand for."""
    encoded = pa.concat_arrays([values]).dictionary_encode()
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary


def _count(batches):
    """Occurrences of each term, and documents that have it, by lang and source. Rows: lang, source, text."""
    for batch in slices(batches, 2):
        data, offsets = text_bytes(batch.column(2))
        data = lower_case(data)
        starts, ends, before = word_spans(data, offsets, NOT_LETTERS)
        if not len(starts):
            continue
        (lang, langs), (source, sources) = _codes(batch.column(0)), _codes(batch.column(1))
        group = lang * len(sources) + source
        _, first, term = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        own, times = np.unique(np.repeat(np.arange(len(group)), np.diff(before)) * len(first) + term, return_counts=True)
        document, term = np.divmod(own, len(first))
        used, row = np.unique(group[document] * len(first) + term, return_inverse=True)
        documents, order = np.bincount(row), np.argsort(row, kind="stable")
        n = np.add.reduceat(times[order], np.cumsum(documents) - documents)
        group, term = np.divmod(used, len(first))
        terms = pa.array([data[a:b].tobytes() for a, b in zip(starts[first].tolist(), ends[first].tolist())], pa.binary()).cast(pa.string())
        lang, source = np.divmod(group, len(sources))
        yield pa.RecordBatch.from_arrays(
            [langs.take(pa.array(lang)), sources.take(pa.array(source)), terms.take(pa.array(term)), pa.array(n), pa.array(documents)],
            ["lang", "source", "term", "n", "documents"],
        )


def share(count: str, size: str) -> str:
    """SQL of a term's share, in parts of WHOLE and never 0: its count, and 1 for each term, over those of all terms."""
    return f"1 + ({WHOLE} * (cast({count} as decimal(27, 0)) + 1)) div {size}"


def divergence(p: str, q: str) -> str:
    """SQL of how far a share p departs from a share q."""
    return f"(({p} - {q}) * ({p} - {q})) div {q}"


def tree_nodes(lengths: np.ndarray, items: np.ndarray, times: np.ndarray, roots: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The nodes of the tree that sorted rows make: the row that first has each, its depth, and the times of all rows below it.

    lengths are those of the rows, items their items one row after another, one
    line each, and rows with different roots share nothing.
    """
    first = np.cumsum(lengths) - lengths
    shared = np.zeros(len(lengths), np.int64)
    alike = np.flatnonzero(roots[1:] == roots[:-1]) + 1
    depth = 0
    while len(alike):
        alike = alike[np.minimum(lengths[alike], lengths[alike - 1]) > depth]
        alike = alike[(items[first[alike] + depth] == items[first[alike - 1] + depth]).all(axis=1)]
        depth += 1
        shared[alike] = depth
    before = np.concatenate([[0], np.cumsum(times)])
    rows, depths, below = [], [], []
    for depth in range(int(lengths.max(initial=0))):
        begin = np.flatnonzero(shared <= depth)
        total = before[np.append(begin[1:], len(lengths))] - before[begin]
        new = lengths[begin] > depth
        rows.append(begin[new])
        depths.append(np.full(new.sum(), depth))
        below.append(total[new])
    return tuple(np.concatenate(x) if x else np.zeros(0, np.int64) for x in (rows, depths, below))


def _departs(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


def _correct(batches):
    """What the terms that both sources of a pair use add to the sum of their single terms. Rows: lang, path, times."""
    for batch in batches:
        lengths = batch.column(1).value_lengths().to_numpy().astype(np.int64)
        flat = batch.column(1).flatten()
        (lang, langs), (source, sources) = _codes(batch.column(0)), _codes(flat.field("source"))
        p, unused = (flat.field(name).to_numpy() for name in ("p", "unused"))
        row, depth, below = tree_nodes(lengths, np.stack([source, p], axis=1), batch.column(2).to_numpy(), lang)
        first = np.cumsum(lengths) - lengths
        inner = depth > 0
        row, depth, below = row[inner], depth[inner], below[inner]
        done = np.cumsum(depth)
        start = 0
        while start < len(row):
            end = max(start + 1, int(np.searchsorted(done, (done[start - 1] if start else 0) + CORRECTIONS, "right")))
            size = depth[start:end]
            top = np.repeat(first[row[start:end]], size)
            node = top + np.repeat(size, size)
            above = top + np.arange(len(top)) - np.repeat(np.cumsum(size) - size, size)
            times, root = np.repeat(below[start:end], size), np.repeat(lang[row[start:end]], size)
            pairs, values = [], []
            for one, other in ((node, above), (above, node)):
                value = _departs(p[one], p[other]) - _departs(p[one], unused[other]) - _departs(unused[one], p[other]) + _departs(unused[one], unused[other])
                pairs.append((root * len(sources) + source[one]) * len(sources) + source[other])
                values.append(value * times)
            pairs, values = np.concatenate(pairs), np.concatenate(values)
            order = np.argsort(pairs, kind="stable")
            pairs, begin = np.unique(pairs[order], return_index=True)
            group, other = np.divmod(pairs, len(sources))
            root, one = np.divmod(group, len(sources))
            columns = [langs.take(pa.array(root)), sources.take(pa.array(one)), sources.take(pa.array(other)), pa.array(np.add.reduceat(values[order], begin))]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "item", "value"])
            start = end


def audit_sources(docs: DataFrame, lang_column: str = "lang", source_column: str = "source", text_column: str = "text") -> DataFrame:
    """How far the sources of each language diverge, and the terms that each favours.

    Terms are runs of letters and of characters beyond ASCII, with A-Z in lower
    case, that occur in at least LEAST_DOCUMENTS documents of the language. The
    result has lang, source, part, item, value and rank. In part "pair", item is
    another source of the language, and value the sum of the divergence over all
    terms. In part "term", item is a term that the source uses more than its
    language, for the TOP_TERMS with the greatest divergence. Ranks go by value,
    then item.

    Null texts, languages and sources count as empty ones, each row is a
    document, and other columns aren't read. A source without terms is compared,
    too. An empty table gives no rows. Since every two sources of a language
    make a row of the result, a term's counts by source are taken to fit in a row.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "source-audit")
    texts = docs.select(*(F.coalesce(F.col(f"`{c}`"), F.lit("")).alias(name) for c, name in ((lang_column, "lang"), (source_column, "source"), (text_column, "text"))))

    counts = texts.mapInArrow(_count, COUNTS).groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))
    rows = counts.groupBy("lang", "term").agg(F.sum("documents").alias("documents"), F.sum("n").alias("n"), F.sort_array(F.collect_list(F.struct("source", "n"))).alias("path"))
    rows.filter(F.col("documents") >= LEAST_DOCUMENTS).write.parquet(f"{folder}/terms")
    terms = spark.read.parquet(f"{folder}/terms")

    used = terms.select("lang", F.inline("path")).groupBy("lang", "source").agg(F.sum("n").alias("n"))
    kinds = terms.groupBy("lang").agg(F.count("*").alias("terms"))
    groups = texts.select("lang", "source").distinct().join(used, ["lang", "source"], "left").join(kinds, "lang", "left").fillna(0, ["n", "terms"])
    groups.withColumn("size", F.greatest(F.col("n") + F.col("terms"), F.lit(1))).withColumn("unused", F.expr(share("0", "size"))).write.parquet(f"{folder}/groups")
    groups = spark.read.parquet(f"{folder}/groups")

    sizes = groups.groupBy("lang").agg((F.sum("n") + F.max("terms")).alias("size"), F.map_from_entries(F.collect_list(F.struct("source", F.struct("size", "unused")))).alias("sources"))
    sizes = F.broadcast(sizes) if groups.count() <= BROADCAST_ROWS else sizes
    path = f"transform(path, x -> struct(x.source as source, {share('x.n', 'sources[x.source].size')} as p, sources[x.source].unused as unused))"
    shares = terms.join(sizes, "lang").selectExpr("lang", "term", f"{share('n', 'size')} as usual", f"{path} as path")

    favoured = shares.select("lang", "term", "usual", F.inline("path")).filter("p > usual").selectExpr("lang", "source", "'term' as part", "term as item", f"{divergence('p', 'usual')} as value")

    others = groups.select("lang", F.col("source").alias("item"), F.col("unused").alias("item_unused"))
    pairs = groups.select("lang", "source", "terms", "unused").join(others, "lang").filter("source != item").withColumn("neither", F.expr(divergence("unused", "item_unused")))
    held = shares.select("lang", F.inline("path")).groupBy("lang", "source", "p").agg(F.count("*").alias("times"))
    pair = ("lang", "source", "item")
    parts = pairs.selectExpr(*pair, "terms * neither as value")
    parts = parts.unionAll(pairs.join(held, ["lang", "source"]).selectExpr(*pair, f"times * ({divergence('p', 'item_unused')} - neither)"))
    parts = parts.unionAll(pairs.join(held.withColumnRenamed("source", "item"), ["lang", "item"]).selectExpr(*pair, f"times * ({divergence('unused', 'p')} - neither)"))
    # the first sources of a path are enough to keep rows that begin alike together
    tree = shares.groupBy("lang", "path").agg(F.count("*").alias("times")).repartitionByRange("lang", F.slice("path", 1, 3)).sortWithinPartitions("lang", "path")
    parts = parts.unionAll(tree.mapInArrow(_correct, CORRECTED))
    apart = parts.groupBy(*pair).agg(F.sum(F.col("value").cast("decimal(38,0)")).cast("long").alias("value")).select("lang", "source", F.lit("pair").alias("part"), "item", "value")

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    best = favoured.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= TOP_TERMS)
    return apart.withColumn("rank", F.row_number().over(order)).unionAll(best)
