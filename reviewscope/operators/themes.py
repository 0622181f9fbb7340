"""Rule-based issue themes: review units, rule matching, document themes,
validation samples and the theme report tables.

Rules come from a ten-row policy table. The phrases of all rules compile to one
pattern that shares their common beginnings, so a text is searched once, and
each rule then looks at the few phrases found. Matching is a projection over
review units with no join.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewscope.functions.exprs import PRICE_BANDS, PRIORITY_LEVELS, lift, md5_order_key, strip_ws
from reviewscope.operators.lexicon import Lexicon, ThemeRule
from reviewscope.operators.stats import with_scalars
from reviewscope.operators.text import _str_array, join_tokens, split_reviews, split_tokens

ROLE_D = "Topic modeling target"
ROLE_S = "Comparison baseline"
UNIT_DROP_FAMILIES = ("transaction", "delivery", "evaluative")
DOC_COLUMNS = ["analysis_pool_role", "price_band", "issue_priority_level", "product_display_name"]


def title_text(name: Column) -> Column:
    """Lower-cased title with each run of characters other than a-z and 0-9 made one space."""
    return F.regexp_replace(F.lower(F.coalesce(name, F.lit(""))), "[^a-z0-9]+", " ")


def phrases_of(terms: Iterable[str | None]) -> set[str]:
    """The terms with single spaces between their words; empty ones are none."""
    return {" ".join(t.split()) for t in terms if t and t.split()}


def _endings(phrases: set[str]) -> str:
    """A pattern for the longest of ``phrases`` that stands at a place and ends with a whole word."""
    following: dict[str, set[str]] = {}
    for p in phrases - {""}:
        following.setdefault(p[0], set()).add(p[1:])
    options = [(r"\s" if c == " " else re.escape(c)) + _endings(rest) for c, rest in sorted(following.items())]
    if "" in phrases:
        options.append(r"(?!\S)")
    return options[0] if len(options) == 1 else f"(?:{'|'.join(options)})"


def phrases_in(text: Column, phrases: set[str]) -> Column:
    """The longest phrase from each word of ``text`` on, each once, from one search."""
    if not phrases:
        return F.array().cast("array<string>")
    found = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(rf"(?<!\S)(?=({_endings(phrases)}))"), F.lit(1))
    return F.array_distinct(F.transform(found, lambda p: F.translate(p, "\t\n\x0b\f\r", " " * 5)))


def holds_term(found: Column, phrases: set[str], terms: list[str]) -> Column:
    """Whether one of ``terms`` was in the text that ``found`` comes from: it begins one of the phrases found."""
    wanted = phrases_of(terms)
    telling = sorted(p for p in phrases if any(p == t or p.startswith(f"{t} ") for t in wanted))
    return F.arrays_overlap(found, _str_array(telling)) if telling else F.lit(False)


def review_units(clipped: DataFrame, views: DataFrame, docs: DataFrame, lex: Lexicon) -> DataFrame:
    """Numbered reviews of documents whose product-cause view is non-empty, minus remedy tokens."""
    keep = views.where((F.col("view") == "product_cause") & (F.col("token_count") > 0)).select("document_id")
    d = clipped.join(keep, "document_id", "left_semi").join(
        docs.select("document_id", *DOC_COLUMNS), "document_id", "left")
    d = d.withColumn("_reviews", split_reviews(F.col("clipped_text")))
    d = d.withColumn("review_total_count", F.size("_reviews").cast("int"))
    drop = _str_array(lex.family_terms(*UNIT_DROP_FAMILIES))
    u = d.select("document_id", "review_total_count", *DOC_COLUMNS,
                 F.posexplode("_reviews").alias("_pos", "_text"))
    text = join_tokens(F.filter(split_tokens(F.col("_text")), lambda t: ~F.array_contains(drop, t)))
    u = u.select("document_id", (F.col("_pos") + 1).cast("int").alias("review_index"), "review_total_count",
                 *DOC_COLUMNS, text.alias("review_text"))
    return u.where(F.col("review_text") != "")


HIT_FIELDS = ["title_hit", "review_hit", "failure_hit", "exclude_hit", "object_gate", "matched"]


def match_themes(units: DataFrame, rules: list[ThemeRule]) -> DataFrame:
    """Per review unit: the five hit flags and the match of every rule, matched themes and primary theme."""
    phrases = phrases_of(t for r in rules for t in (*r.title_terms, *r.review_terms, *r.failure_terms, *r.exclude_terms))
    units = units.withColumn("_in_title", phrases_in(title_text(F.col("product_display_name")), phrases)) \
        .withColumn("_in_review", phrases_in(F.col("review_text"), phrases))
    flags = []
    for r in rules:
        th = holds_term(F.col("_in_title"), phrases, r.title_terms)
        rh = holds_term(F.col("_in_review"), phrases, r.review_terms)
        fh = holds_term(F.col("_in_review"), phrases, r.failure_terms)
        eh = holds_term(F.col("_in_title"), phrases, r.exclude_terms) | holds_term(F.col("_in_review"), phrases, r.exclude_terms)
        gate = th | (F.lit(False) if r.title_only else rh)
        flags.append(F.struct(
            F.lit(r.bucket_name).alias("bucket_name"), th.alias("title_hit"), rh.alias("review_hit"),
            fh.alias("failure_hit"), eh.alias("exclude_hit"), gate.alias("object_gate"),
            (gate & fh & ~eh).alias("matched"),
        ))
    m = units.withColumn("theme_hits", F.array(*flags) if flags else F.array().cast(
        "array<struct<bucket_name:string,title_hit:boolean,review_hit:boolean,failure_hit:boolean,"
        "exclude_hit:boolean,object_gate:boolean,matched:boolean>>"))
    matched = F.transform(F.filter("theme_hits", lambda h: h["matched"]), lambda h: h["bucket_name"])
    m = m.withColumn("matched_buckets", matched).drop("_in_title", "_in_review")
    primary = F.lit(None).cast("string")
    for r in sorted(rules, key=lambda r: (r.match_rank, r.bucket_name), reverse=True):
        primary = F.when(F.array_contains("matched_buckets", r.bucket_name), F.lit(r.bucket_name)).otherwise(primary)
    return m.select("*", F.size("matched_buckets").cast("int").alias("matched_bucket_count"),
                    primary.alias("review_primary_bucket"))


def theme_pairs(matches: DataFrame, rules: list[ThemeRule], min_reviews: int = 2) -> DataFrame:
    """Long table (document, theme, matched_review_count, matched_review_ratio, holds)."""
    order = {r.bucket_name: r.display_order for r in rules}
    order_map = F.create_map(*[F.lit(x) for kv in order.items() for x in kv])
    e = matches.select("document_id", "review_total_count", *DOC_COLUMNS,
                       F.explode("matched_buckets").alias("bucket_name"))
    p = e.groupBy("document_id", "review_total_count", *DOC_COLUMNS, "bucket_name").agg(
        F.count(F.lit(1)).alias("matched_review_count"))
    return p.select(
        "*",
        F.try_divide(F.col("matched_review_count").cast("double"),
                     F.nullif(F.col("review_total_count"), F.lit(0)).cast("double")).alias("matched_review_ratio"),
        (F.col("matched_review_count") >= min_reviews).alias("holds"),
        F.try_element_at(order_map, F.col("bucket_name")).alias("display_order"),
    )


def document_themes(matches: DataFrame, pairs: DataFrame) -> DataFrame:
    docs = matches.select("document_id", "review_total_count", *DOC_COLUMNS).dropDuplicates(["document_id"])
    held = pairs.where("holds").groupBy("document_id").agg(
        F.array_sort(F.collect_list(F.struct("display_order", "bucket_name"))).alias("_held"))
    j = docs.join(held, "document_id", "left")
    names = F.coalesce(F.transform("_held", lambda s: s["bucket_name"]), F.array().cast("array<string>"))
    j = j.withColumn("held_buckets", names).withColumn("held_bucket_count", F.size("held_buckets").cast("int"))
    return j.select(
        "document_id", *DOC_COLUMNS[:3], "product_display_name", "review_total_count", "held_buckets",
        "held_bucket_count", (F.col("held_bucket_count") > 0).alias("has_any_bucket"),
        (F.col("held_bucket_count") >= 2).alias("has_multiple_buckets"),
    )


def primary_theme(pairs: DataFrame) -> DataFrame:
    w = Window.partitionBy("document_id").orderBy(
        F.col("matched_review_count").desc(), F.col("matched_review_ratio").desc_nulls_last(), "bucket_name")
    top = pairs.where("holds").withColumn("_r", F.row_number().over(w)).where("_r = 1")
    return top.select("document_id", F.col("bucket_name").alias("primary_bucket"),
                      F.col("matched_review_count").cast("bigint"), "matched_review_ratio")


def threshold_audit(doc_themes: DataFrame, matches: DataFrame) -> DataFrame:
    any_match = matches.groupBy("document_id").agg(F.max(F.col("matched_bucket_count") > 0).alias("_any"))
    j = doc_themes.join(any_match, "document_id", "left")
    anym = F.coalesce(F.col("_any"), F.lit(False))
    short = F.col("review_total_count") < 2
    return j.groupBy("analysis_pool_role").agg(
        F.count(F.lit(1)).alias("document_count"),
        F.count_if(short).alias("short_document_count"),
        F.count_if(anym).alias("any_match_document_count"),
        F.count_if(short & anym).alias("short_matched_count"),
        F.count_if(~F.col("has_any_bucket")).alias("unclassified_count"),
        F.count_if(anym & ~F.col("has_any_bucket")).alias("matched_below_threshold_count"),
    )


def threshold_sensitivity(pairs: DataFrame, doc_themes: DataFrame, thresholds=(1, 2, 3)) -> DataFrame:
    grid = doc_themes.select("analysis_pool_role").distinct().select(
        "analysis_pool_role", F.explode(F.array(*[F.lit(int(t)) for t in thresholds])).alias("threshold"))
    p = pairs.where(F.col("matched_review_count") >= 1)
    rows = []
    for t in thresholds:
        rows.append(p.where(F.col("matched_review_count") >= t).groupBy("analysis_pool_role").agg(
            F.count(F.lit(1)).alias("pair_count"), F.count_distinct("document_id").alias("document_count"),
        ).withColumn("threshold", F.lit(t)))
    counts = rows[0]
    for r in rows[1:]:
        counts = counts.unionByName(r)
    j = grid.join(counts, ["analysis_pool_role", "threshold"], "left").select(
        "analysis_pool_role", "threshold",
        F.coalesce(F.col("pair_count"), F.lit(0)).cast("bigint").alias("pair_count"),
        F.coalesce(F.col("document_count"), F.lit(0)).cast("bigint").alias("document_count"))
    base = j.where(F.col("threshold") == thresholds[0]).select("analysis_pool_role", F.col("pair_count").alias("_p1"))
    j = j.join(base, "analysis_pool_role", "left")
    lost = F.col("_p1") - F.col("pair_count")
    return j.select("analysis_pool_role", "threshold", "pair_count", "document_count",
                    lost.cast("bigint").alias("pairs_lost_from_1"),
                    F.try_divide(lost.cast("double"), F.nullif(F.col("_p1"), F.lit(0)).cast("double"))
                    .alias("loss_ratio_from_1"))


def positive_sample(matches: DataFrame, pairs: DataFrame, n: int = 50, seed: int = 42) -> DataFrame:
    """n matched reviews per theme from documents where the theme holds, in seeded MD5 order."""
    e = matches.select("document_id", "review_index", "price_band", "issue_priority_level",
                       "product_display_name", "review_text", F.explode("theme_hits").alias("h")) \
        .where(F.col("h.matched"))
    e = e.select("*", F.col("h.bucket_name").alias("bucket_name"))
    held = pairs.where("holds").select("document_id", "bucket_name")
    c = e.join(held, ["document_id", "bucket_name"], "left_semi")
    key = md5_order_key(F.lit(str(seed)), F.col("bucket_name"), F.col("document_id"), F.col("review_index"))
    w = Window.partitionBy("bucket_name").orderBy(key, "document_id", "review_index")
    top = c.withColumn("sample_rank", F.row_number().over(w)).where(F.col("sample_rank") <= n)
    return top.select(
        "bucket_name", F.col("sample_rank").cast("int"), "document_id", "review_index", "price_band",
        "issue_priority_level", "product_display_name", "review_text",
        *[F.col(f"h.{f}").alias(f) for f in HIT_FIELDS[:5]],
        F.lit("").alias("is_valid_match"), F.lit("").alias("error_type"), F.lit("").alias("validation_note"),
    )


def negative_sample(matches: DataFrame, doc_themes: DataFrame, n: int = 20, seed: int = 42) -> DataFrame:
    """n unmatched reviews per (role, band, priority) from unclassified documents."""
    unclassified = doc_themes.where(~F.col("has_any_bucket")).select("document_id")
    c = matches.where(F.col("matched_bucket_count") == 0).join(unclassified, "document_id", "left_semi")
    key = md5_order_key(F.lit(str(seed)), F.col("document_id"), F.col("review_index"))
    w = Window.partitionBy("analysis_pool_role", "price_band", "issue_priority_level") \
        .orderBy(key, "document_id", "review_index")
    top = c.withColumn("sample_rank", F.row_number().over(w)).where(F.col("sample_rank") <= n)
    return top.select(
        "analysis_pool_role", "price_band", "issue_priority_level", F.col("sample_rank").cast("int"),
        "document_id", "review_index", "product_display_name", "review_text",
        F.lit("").alias("is_missed_match"), F.lit("").alias("missed_bucket_name"),
        F.lit("").alias("validation_note"),
    )


def _verdict(labels: DataFrame, sheet: str) -> DataFrame:
    """Label rows of one sheet, once per label_id, with a TRUE/FALSE verdict; others dropped."""
    v = F.upper(strip_ws(F.col("verdict")))
    return (labels.where(F.col("sheet") == sheet).dropDuplicates(["label_id"])
            .withColumn("_v", F.when(v == "TRUE", True).when(v == "FALSE", False))
            .where(F.col("_v").isNotNull()))


def _label_counts(df: DataFrame, key: Column, group: str) -> DataFrame:
    """'key=count' strings per group, sorted by key."""
    c = df.groupBy(group, key.alias("_k")).agg(F.count(F.lit(1)).alias("_n"))
    return c.groupBy(group).agg(F.array_sort(F.collect_list(F.concat(
        F.col("_k"), F.lit("="), F.col("_n").cast("string")))).alias("_list"))


def _trim_or_unspecified(c: Column) -> Column:
    t = strip_ws(c)
    return F.when(t.isNull() | (t == ""), "unspecified").otherwise(t)


def theme_precision(labels: DataFrame, rules_df: DataFrame) -> DataFrame:
    v = _verdict(labels, "positive").withColumn("bucket_name", strip_ws("bucket_name"))
    agg = v.groupBy("bucket_name").agg(
        F.count(F.lit(1)).alias("reviewed_count"), F.count_if(F.col("_v")).alias("valid_count"))
    errs = _label_counts(v.where(~F.col("_v")), _trim_or_unspecified(F.col("error_type")), "bucket_name")
    j = rules_df.select("bucket_name", "precision_target").join(agg, "bucket_name", "left") \
        .join(errs, "bucket_name", "left")
    reviewed = F.coalesce(F.col("reviewed_count"), F.lit(0)).cast("bigint")
    precision = F.try_divide(F.col("valid_count").cast("double"), F.nullif(reviewed, F.lit(0)).cast("double"))
    j = j.select("bucket_name", reviewed.alias("reviewed_count"),
                 F.coalesce(F.col("valid_count"), F.lit(0)).cast("bigint").alias("valid_count"),
                 precision.alias("precision"), "precision_target",
                 F.coalesce(F.col("_list"), F.array().cast("array<string>")).alias("invalid_by_error_type"))
    decision = F.when(F.col("precision").isNull(), "Not reviewed") \
        .when(F.col("precision") >= F.col("precision_target"), "Keep as final").otherwise("Tighten rule")
    return j.select("bucket_name", "reviewed_count", "valid_count", "precision", "precision_target",
                    decision.alias("decision"), "invalid_by_error_type")


def rule_errors(labels: DataFrame, rules_df: DataFrame, rules: list[ThemeRule], reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Which words of each theme's rule come with false matches: per theme and term, judged labels and their precision.

    A label holds a term if a review that it points at does, or for title terms the title of that review's product.
    Returns a row for every term, with the theme's precision among the labels without it.
    """
    judged = _verdict(labels, "positive").select("label_id", strip_ws("bucket_name").alias("bucket_name"), "_v",
                                                 "parent_asin", "user_id", F.col("review_timestamp").alias("timestamp"))
    titles = products.select("category_name", "parent_asin", "product_title")
    phrases = phrases_of(t for r in rules for t in (*r.title_terms, *r.review_terms, *r.failure_terms))
    found = judged.join(reviews.select("category_name", "parent_asin", "user_id", "timestamp", "text"),
                        ["parent_asin", "user_id", "timestamp"]).join(titles, ["category_name", "parent_asin"], "left") \
        .select("label_id", "bucket_name", "_v", phrases_in(title_text(F.col("product_title")), phrases).alias("_title"),
                phrases_in(title_text(F.col("text")), phrases).alias("_text"))
    per_label = found.groupBy("label_id", "bucket_name", "_v").agg(
        *(F.array_distinct(F.flatten(F.collect_list(c))).alias(c) for c in ("_title", "_text")))
    kinds = {"title": "title_terms", "review": "review_terms", "failure": "failure_terms"}
    terms = reduce(DataFrame.unionByName, [rules_df.select(
        "bucket_name", F.lit(kind).alias("term_kind"), F.explode(F.array_distinct(column)).alias("term"))
        for kind, column in kinds.items()])
    # A term was in the text if it begins a phrase found there. The rules are few and bound this join.
    place = F.when(F.col("term_kind") == "title", F.col("_title")).otherwise(F.col("_text"))
    term = F.array_join(F.filter(F.split("term", r"\s+"), lambda w: w != ""), " ")
    holds = F.exists(place, lambda p: (p == term) | p.startswith(F.concat(term, F.lit(" "))))
    counts = terms.join(per_label, "bucket_name", "left").withColumn("_holds", F.coalesce(holds, F.lit(False))) \
        .groupBy("bucket_name", "term_kind", "term").agg(
            F.count_if("_holds").alias("label_count"), F.count_if(F.col("_holds") & ~F.col("_v")).alias("invalid_count"),
            F.count_if(~F.col("_holds") & F.col("label_id").isNotNull()).alias("_others"),
            F.count_if(~F.col("_holds") & F.col("_v")).alias("_valid_others"))
    return counts.select("bucket_name", "term_kind", "term", "label_count", "invalid_count",
                         (1 - F.try_divide("invalid_count", "label_count")).alias("precision"),
                         F.try_divide("_valid_others", "_others").alias("precision_without"))


def missed_rate(labels: DataFrame) -> DataFrame:
    v = _verdict(labels, "missed")
    agg = v.groupBy("cohort_role").agg(
        F.count(F.lit(1)).alias("reviewed_count"), F.count_if(F.col("_v")).alias("missed_count"))
    buckets = _label_counts(v.where(F.col("_v")), _trim_or_unspecified(F.col("bucket_name")), "cohort_role")
    j = agg.join(buckets, agg["cohort_role"].eqNullSafe(buckets["cohort_role"]), "left")
    return j.select(agg["cohort_role"], F.col("reviewed_count").cast("bigint"),
                    F.col("missed_count").cast("bigint"),
                    (F.col("missed_count") / F.col("reviewed_count")).alias("missed_rate"),
                    F.coalesce(F.col("_list"), F.array().cast("array<string>")).alias("missed_buckets"))


# -- theme reports --------------------------------------------------------------------------
def theme_dictionary(rules_df: DataFrame) -> DataFrame:
    label = F.initcap(F.regexp_replace("bucket_name", "_", " "))
    objects = F.array_distinct(F.concat("title_terms", "review_terms"))
    desc = F.concat(
        F.lit("Reviews that name "), F.array_join(F.slice(objects, 1, 3), ", "),
        F.lit(" or a similar object together with a failure such as "),
        F.array_join(F.slice("failure_terms", 1, 2), " or "),
        F.when(F.col("title_only"), F.lit("; the object must be in the product title")).otherwise(F.lit("")),
    )
    return rules_df.select(
        "bucket_name", "display_order", "match_rank", "title_only", "precision_target",
        label.alias("bucket_label"), desc.alias("bucket_description"),
        F.size(objects).cast("int").alias("object_term_count"),
        F.size(F.array_distinct("failure_terms")).cast("int").alias("failure_term_count"),
    )


def theme_coverage(doc_themes: DataFrame) -> DataFrame:
    agg = doc_themes.groupBy("analysis_pool_role").agg(
        F.count(F.lit(1)).alias("document_count"),
        F.count_if("has_any_bucket").alias("any_bucket_count"),
        F.count_if("has_multiple_buckets").alias("multiple_bucket_count"),
        F.count_if(~F.col("has_any_bucket")).alias("unclassified_count"),
    )
    n = F.col("document_count").cast("double")
    return agg.select("*", *[(F.col(c) / n).alias(c.replace("_count", "_ratio")) for c in (
        "any_bucket_count", "multiple_bucket_count", "unclassified_count")])


def _held_long(doc_themes: DataFrame) -> DataFrame:
    return doc_themes.select("document_id", "analysis_pool_role", "price_band", "issue_priority_level",
                             F.explode("held_buckets").alias("bucket_name"))


def theme_lift(doc_themes: DataFrame, rules_df: DataFrame) -> DataFrame:
    held = _held_long(doc_themes).groupBy("bucket_name").agg(
        F.count_if(F.col("analysis_pool_role") == ROLE_D).alias("document_count_d"),
        F.count_if(F.col("analysis_pool_role") == ROLE_S).alias("document_count_s"))
    totals = doc_themes.agg(F.count_if(F.col("analysis_pool_role") == ROLE_D).alias("_nd"),
                            F.count_if(F.col("analysis_pool_role") == ROLE_S).alias("_ns"))
    j = with_scalars(rules_df.select("bucket_name", "display_order").join(held, "bucket_name", "left"), totals)
    cd = F.coalesce(F.col("document_count_d"), F.lit(0)).cast("bigint")
    cs = F.coalesce(F.col("document_count_s"), F.lit(0)).cast("bigint")
    rd = F.coalesce(F.try_divide(cd.cast("double"), F.nullif(F.col("_nd"), F.lit(0)).cast("double")), F.lit(0.0))
    rs = F.coalesce(F.try_divide(cs.cast("double"), F.nullif(F.col("_ns"), F.lit(0)).cast("double")), F.lit(0.0))
    return j.select("bucket_name", "display_order", cd.alias("document_count_d"), cs.alias("document_count_s"),
                    rd.alias("ratio_d"), rs.alias("ratio_s"), lift(rd, rs).alias("lift"), (rd - rs).alias("gap"))


def theme_overview(lifts: DataFrame, niche: int = 100, strong_lift: float = 8.0, moderate_lift: float = 4.0,
                   min_ratio: float = 0.03, broad_ratio: float = 0.08, high: int = 1000, moderate: int = 300,
                   limited: int = 100, small_baseline: int = 50) -> DataFrame:
    d, rd, lf = F.col("document_count_d"), F.col("ratio_d"), F.col("lift")
    signal = (F.when(d < niche, "Niche signal")
              .when((lf >= strong_lift) & (rd >= min_ratio), "Strong separator")
              .when((lf >= moderate_lift) & (rd >= min_ratio), "Moderate separator")
              .when(rd >= broad_ratio, "Broad operational risk").otherwise("Supporting signal"))
    evidence = F.when(d >= high, "High").when(d >= moderate, "Moderate").when(d >= limited, "Limited").otherwise("Low")
    caution = F.when(d < niche, "Low volume").when(F.col("document_count_s") < small_baseline, "Small baseline") \
        .otherwise("None")
    return lifts.select("bucket_name", "display_order", "document_count_d", "document_count_s", "ratio_d", "lift",
                        signal.alias("signal_type"), evidence.alias("evidence_level"), caution.alias("caution"))


def _exposure(doc_themes: DataFrame, dim: str):
    """Documents per (role, dim value) and documents holding each theme in those cells."""
    cells = doc_themes.groupBy("analysis_pool_role", dim).agg(F.count(F.lit(1)).alias("_docs"))
    held = _held_long(doc_themes).groupBy("analysis_pool_role", dim, "bucket_name").agg(
        F.count(F.lit(1)).alias("_held"))
    return cells, held


def _share(docs: Column, held: Column) -> Column:
    """Held share of a cell, NULL when the cell has no documents."""
    return F.when(docs > 0, F.coalesce(held, F.lit(0)) / docs)


def price_exposure(doc_themes: DataFrame, rules: list[ThemeRule]) -> DataFrame:
    """Share of documents holding each theme per price band, dissatisfied against satisfied."""
    cells, held = _exposure(doc_themes, "price_band")
    grid = doc_themes.sparkSession.createDataFrame(
        [(band, r.bucket_name) for band in PRICE_BANDS for r in rules], "price_band string, bucket_name string")

    def share(role: str, name: str) -> DataFrame:
        c = cells.where(F.col("analysis_pool_role") == role).drop("analysis_pool_role")
        h = held.where(F.col("analysis_pool_role") == role).drop("analysis_pool_role")
        g = grid.join(c, "price_band", "left").join(h, ["price_band", "bucket_name"], "left")
        return g.select("price_band", "bucket_name", _share(F.col("_docs"), F.col("_held")).alias(name))

    j = share(ROLE_D, "share_d").join(share(ROLE_S, "share_s"), ["price_band", "bucket_name"])
    return j.select("price_band", "bucket_name", "share_d", "share_s",
                    lift(F.col("share_d"), F.col("share_s")).alias("lift"),
                    (F.col("share_d") - F.col("share_s")).alias("gap"))


PRIORITY_SHARE_NAMES = {"Highest priority": "share_highest_priority", "Priority review": "share_priority_review",
                        "Monitor": "share_monitor"}


def priority_exposure(doc_themes: DataFrame, rules: list[ThemeRule]) -> DataFrame:
    """Share of documents holding each theme per role and priority; Priority review against Monitor."""
    cells, held = _exposure(doc_themes, "issue_priority_level")
    base = doc_themes.select("analysis_pool_role").distinct().select(
        "analysis_pool_role", F.explode(F.array(*[F.lit(r.bucket_name) for r in rules])).alias("bucket_name"))
    out = base
    for lvl, name in PRIORITY_SHARE_NAMES.items():
        c = cells.where(F.col("issue_priority_level") == lvl).drop("issue_priority_level")
        h = held.where(F.col("issue_priority_level") == lvl).drop("issue_priority_level")
        s = base.join(c, "analysis_pool_role", "left").join(h, ["analysis_pool_role", "bucket_name"], "left") \
            .select("analysis_pool_role", "bucket_name", _share(F.col("_docs"), F.col("_held")).alias(name))
        out = out.join(s, ["analysis_pool_role", "bucket_name"], "left")
    pr, mo = F.col("share_priority_review"), F.col("share_monitor")
    return out.select("analysis_pool_role", "bucket_name", *PRIORITY_SHARE_NAMES.values(),
                      lift(pr, mo).alias("lift"), (pr - mo).alias("gap"))


def theme_cooccurrence(doc_themes: DataFrame, rules: list[ThemeRule], scopes: str = "all_and_roles") -> DataFrame:
    ordered = [r.bucket_name for r in rules]
    pairs = [(a, b) for i, a in enumerate(ordered) for b in ordered[i + 1:]]
    scope_col = F.explode(F.array(F.lit("All"), F.col("analysis_pool_role"))) if scopes == "all_and_roles" \
        else F.lit("All")
    d = doc_themes.select("document_id", scope_col.alias("scope"), "held_buckets")
    totals = d.groupBy("scope").agg(F.count(F.lit(1)).alias("total_documents"))
    singles = d.select("scope", F.explode("held_buckets").alias("b")).groupBy("scope", "b").agg(
        F.count(F.lit(1)).alias("n"))
    pair_rows = d.select("scope", F.explode(F.filter(F.transform(
        F.array(*[F.array(F.lit(a), F.lit(b)) for a, b in pairs]) if pairs else F.array().cast("array<array<string>>"),
        lambda p: F.when(F.array_contains("held_buckets", p[0]) & F.array_contains("held_buckets", p[1]), p)),
        lambda p: p.isNotNull())).alias("p"))
    joint = pair_rows.groupBy("scope", F.col("p")[0].alias("bucket_a"), F.col("p")[1].alias("bucket_b")).agg(
        F.count(F.lit(1)).alias("joint_count"))
    pair_structs = [F.struct(F.lit(a).alias("bucket_a"), F.lit(b).alias("bucket_b")) for a, b in pairs]
    g = totals.select("scope", F.explode(F.array(*pair_structs) if pairs else F.array().cast(
        "array<struct<bucket_a:string,bucket_b:string>>")).alias("_p")).select("scope", "_p.*")
    sa = singles.select("scope", F.col("b").alias("bucket_a"), F.col("n").alias("count_a"))
    sb = singles.select("scope", F.col("b").alias("bucket_b"), F.col("n").alias("count_b"))
    j = g.join(joint, ["scope", "bucket_a", "bucket_b"], "left").join(sa, ["scope", "bucket_a"], "left") \
        .join(sb, ["scope", "bucket_b"], "left").join(totals, "scope", "left")
    z = {c: F.coalesce(F.col(c), F.lit(0)).cast("bigint") for c in ("joint_count", "count_a", "count_b",
                                                                     "total_documents")}

    def div(a: Column, b: Column) -> Column:
        return F.when(b > 0, a / b).otherwise(F.lit(0.0))

    return j.select("scope", "bucket_a", "bucket_b", *[v.alias(k) for k, v in z.items()],
                    div(z["joint_count"], z["total_documents"]).alias("joint_over_total"),
                    div(z["joint_count"], z["count_a"]).alias("joint_over_a"),
                    div(z["joint_count"], z["count_b"]).alias("joint_over_b"))


def theme_intensity(doc_themes: DataFrame) -> DataFrame:
    c = doc_themes.groupBy("analysis_pool_role", "held_bucket_count").agg(F.count(F.lit(1)).alias("document_count"))
    w = Window.partitionBy("analysis_pool_role")
    return c.select("*", (F.col("document_count") / F.sum("document_count").over(w)).alias("document_share"))


def top_products_by_theme(doc_themes: DataFrame, docs: DataFrame, k: int = 10) -> DataFrame:
    d = doc_themes.where(F.col("analysis_pool_role") == ROLE_D).join(
        docs.select("document_id", "parent_asin"), "document_id", "left")
    e = d.select("parent_asin", "product_display_name", "price_band", "issue_priority_level",
                 F.explode("held_buckets").alias("bucket_name"))
    g = e.groupBy("bucket_name", "parent_asin", "product_display_name", "price_band", "issue_priority_level") \
        .agg(F.count(F.lit(1)).alias("document_count"))
    w = Window.partitionBy("bucket_name").orderBy(F.col("document_count").desc(), "parent_asin", "price_band",
                                                  "issue_priority_level", "product_display_name")
    top = g.withColumn("product_rank", F.row_number().over(w)).where(F.col("product_rank") <= k)
    return top.select("bucket_name", F.col("product_rank").cast("int"), "parent_asin", "product_display_name",
                      "price_band", "issue_priority_level", F.col("document_count").cast("bigint"))

