"""The link dimension: candidates from the bulk export, the chosen variant, repair, build.

The export repeats each link's borough and polyline on every reading, in a
few spellings and variants. Candidates are counted with one aggregation (its
map-side partial step collapses the repeats before the shuffle), and the
choice per link is a ``min`` over an ordering struct, not a sort of each link.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadflow.functions import polyline
from roadflow.functions.parsing import whole_number
from roadflow.operators import geometry

DEFAULT_TRIM_IDS = (184, 212)


def link_candidates(raw_bulk: DataFrame) -> DataFrame:
    """Rows per (id, borough, encoded_poly_line) of export rows whose id is a whole number."""
    rows = raw_bulk.select(whole_number("id", "bigint").alias("id"), "borough", "encoded_poly_line")
    return rows.filter(F.col("id").isNotNull()).groupBy("id", "borough", "encoded_poly_line").agg(
        F.count(F.lit(1)).alias("count")
    )


def variant_counts(candidates: DataFrame) -> DataFrame:
    """Number of candidate variants per id and whether there are several."""
    counts = candidates.groupBy("id").agg(F.count(F.lit(1)).alias("variants"))
    return counts.withColumn("several", F.col("variants") > 1)


def split_by_variants(candidates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Candidates of ids with one variant, and of ids with several."""
    counts = variant_counts(candidates)
    one = counts.filter(~F.col("several")).select("id")
    return candidates.join(one, "id", "left_semi"), candidates.join(one, "id", "left_anti")


def link_ids(links: DataFrame) -> DataFrame:
    """Distinct link ids of the dimension."""
    return links.select("link_id").distinct()


def merge_candidates(single: DataFrame, chosen: DataFrame) -> DataFrame:
    """Ids with one variant together with the chosen variant of ids with several."""
    return single.unionByName(chosen)


def best_polyline(candidates: DataFrame) -> DataFrame:
    """Per id, the variant with the fewest backslashes; ties to the smallest polyline, then borough.

    NULLs sort last in every part of the ordering; the count plays no part.
    """
    b = polyline.backslash_count("encoded_poly_line")
    key = F.struct(
        b.isNull().alias("b_null"),
        b.alias("backslashes"),
        F.col("encoded_poly_line").isNull().alias("p_null"),
        F.col("encoded_poly_line"),
        F.col("borough").isNull().alias("r_null"),
        F.col("borough"),
        F.col("count"),
    )
    best = candidates.groupBy("id").agg(F.min(key).alias("k"))
    return best.select(
        "id",
        F.col("k.borough").alias("borough"),
        F.col("k.encoded_poly_line").alias("encoded_poly_line"),
        F.col("k.backslashes").alias("backslashes"),
        F.col("k.count").alias("count"),
    )


def repair_polylines(best: DataFrame, trim_ids=DEFAULT_TRIM_IDS) -> DataFrame:
    """Undo doubled backslashes, then drop the last character of hand-listed ids."""
    unescaped = polyline.unescape_backslashes("encoded_poly_line")
    trim = F.col("id").isin([int(i) for i in trim_ids]) if trim_ids else F.lit(False)
    return best.select("id", F.col("encoded_poly_line").alias("raw"), polyline.drop_last_char_when(unescaped, trim).alias("repaired"))


def mend_shapes(links: DataFrame, raw_bulk: DataFrame) -> DataFrame:
    """Every link with a polyline that decodes, where one can be found, and how it was mended.

    A stored polyline that decodes is kept. Otherwise it may have a stray last
    character, or the export may have the link's shape whole: of the candidates
    that decode, the one that begins most like the stored text is taken, and the
    smallest on ties. repair is none, shortened, replaced or lost.
    """
    stored = F.col("encoded_poly_line")
    damaged = links.filter(~F.coalesce(polyline.is_well_formed(stored), F.lit(False))).select("link_id", stored.alias("stored"))
    exported = raw_bulk.select(whole_number("id", "bigint").alias("link_id"), stored).join(damaged.select("link_id"), "link_id", "left_semi").distinct()
    exported = exported.select("link_id", polyline.unescape_backslashes(stored).alias("candidate")).join(damaged, "link_id")
    shorter = F.left("stored", F.greatest(F.length("stored") - 1, F.lit(0)))
    candidates = exported.select("link_id", "stored", "candidate").unionByName(damaged.withColumn("candidate", shorter))
    alike = polyline.shared_beginning("stored", "candidate")
    order = F.struct((-alike).alias("less"), "candidate", (F.col("candidate") == shorter).alias("shortened"))
    found = candidates.filter(polyline.is_well_formed("candidate")).groupBy("link_id").agg(F.min(order).alias("best"))
    mended = links.join(damaged, "link_id", "left").join(found, "link_id", "left")
    repair = F.when(F.col("stored").isNull() & stored.isNotNull(), "none").when(F.col("best").isNull(), "lost").when(F.col("best.shortened"), "shortened").otherwise("replaced")
    text = F.when(F.col("repair") == "none", stored).otherwise(F.col("best.candidate"))
    mended = geometry.with_points(mended.withColumn("repair", repair).select("link_id", "borough", text.alias("encoded_poly_line"), "repair"))
    length = F.when(F.col("repair") != "lost", geometry.length_miles(F.col("points")))
    return mended.select("link_id", "borough", "encoded_poly_line", "repair", F.when(F.col("repair") != "lost", F.size("points")).alias("vertices"), length.alias("distance"))


def normalize_borough(c) -> "F.Column":
    """Trimmed, each blank-separated word with an upper-case first letter and lower-case rest."""
    return F.initcap(F.trim(F.col(c) if isinstance(c, str) else c))


def link_geometries(raw_bulk: DataFrame, trim_ids=DEFAULT_TRIM_IDS) -> DataFrame:
    """Per export id: the chosen variant's borough, its repaired polyline and decoded points.

    One row per id; ``points`` is NULL when the repaired polyline does not
    decode. This is the small per-link table the dimension and its rejects
    both come from.
    """
    best = best_polyline(link_candidates(raw_bulk))
    repaired = repair_polylines(best, trim_ids).join(best.select("id", "borough"), "id")
    return repaired.select(
        F.col("id").alias("link_id"), "borough", F.col("repaired").alias("encoded_poly_line")
    ).withColumn("points", polyline.decode("encoded_poly_line"))


def dimension_from(geometries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The link dimension and its rejects from :func:`link_geometries`.

    Ids whose polyline does not decode or whose borough is NULL go to the
    rejects with a reason; the others get a normalised borough and their
    length in miles.
    """
    good = geometries.filter(F.col("points").isNotNull() & F.col("borough").isNotNull())
    links = good.select(
        "link_id",
        normalize_borough("borough").alias("borough"),
        "points",
        geometry.length_miles(F.col("points")).alias("distance"),
        "encoded_poly_line",
    )
    reason = F.when(F.col("encoded_poly_line").isNull(), "null_polyline").when(F.col("points").isNull(), "malformed_polyline").otherwise("null_borough")
    rejects = geometries.filter(F.col("points").isNull() | F.col("borough").isNull()).select(
        "link_id", "borough", "encoded_poly_line", reason.alias("reason")
    )
    return links, rejects


def build_links(raw_bulk: DataFrame, trim_ids=DEFAULT_TRIM_IDS) -> tuple[DataFrame, DataFrame]:
    """The link dimension and its rejects, straight from the bulk export."""
    return dimension_from(link_geometries(raw_bulk, trim_ids))


def dimension_checks(links: DataFrame, max_polyline_chars: int = 255) -> DataFrame:
    """Constraint violations of a built dimension: duplicate ids and polylines, long polylines."""
    return links.agg(
        (F.count(F.lit(1)) - F.countDistinct("link_id")).alias("duplicate_link_id"),
        (F.count("encoded_poly_line") - F.countDistinct("encoded_poly_line")).alias("duplicate_polyline"),
        F.count_if(F.char_length("encoded_poly_line") > max_polyline_chars).alias("polyline_too_long"),
    )


def borough_list(links: DataFrame) -> DataFrame:
    """Distinct boroughs as stored, numbered in code-point order, with their link count.

    The numbering window runs over the distinct boroughs only.
    """
    counts = links.groupBy("borough").agg(F.count(F.lit(1)).alias("links"))
    return counts.select("borough", F.row_number().over(Window.orderBy("borough")).cast("int").alias("seq"), "links")


def link_borough_lookup(raw_bulk: DataFrame, links: DataFrame) -> DataFrame:
    """Borough of every whole-number id of the export, NULL when the dimension lacks it."""
    ids = raw_bulk.select(whole_number("id", "bigint").alias("link_id")).filter(F.col("link_id").isNotNull()).distinct()
    return ids.join(links.select("link_id", "borough"), "link_id", "left")
