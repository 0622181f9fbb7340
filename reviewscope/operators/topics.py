"""Topic measures over document-topic weights: assignment, summaries, lifts,
breadth, exposure, phrases, families and the scorecard labels.

Inputs are long tables (document_id, topic, weight) and per-document columns;
every measure is a grouped aggregate or a window over a small per-topic table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewscope.functions.exprs import PRICE_BANDS, PRIORITY_LEVELS, lift
from reviewscope.operators.lexicon import Lexicon
from reviewscope.operators.stats import with_scalars
from reviewscope.operators.text import BOUNDARY, split_tokens

ROLE_D = "Topic modeling target"
ROLE_S = "Comparison baseline"
DOC_COLUMNS = ["analysis_pool_role", "price_band", "issue_priority_level", "sampled_review_count",
               "average_rating", "average_helpful_vote"]


def assign_topics(weights: DataFrame, docs: DataFrame, min_strength: float = 0.06,
                  min_margin: float = 0.03) -> DataFrame:
    """Dominant topic (lowest index among the largest weights), strength, margin and core flag."""
    per = weights.groupBy("document_id").agg(
        F.array_sort(F.collect_list(F.struct("topic", "weight"))).alias("_w"))
    w = F.transform("_w", lambda s: s["weight"])
    strength = F.array_max(w)
    dominant = F.array_position(w, strength) - 1
    desc = F.sort_array(w, asc=False)
    margin = F.when(F.size(desc) >= 2, desc[0] - desc[1]).otherwise(desc[0])
    a = per.select("document_id", dominant.cast("int").alias("dominant_topic"), strength.alias("topic_strength"),
                   margin.alias("topic_margin"))
    j = a.join(docs.select("document_id", *DOC_COLUMNS), "document_id", "left")
    return j.select(
        "document_id", *DOC_COLUMNS, "dominant_topic", "topic_strength", "topic_margin",
        ((F.col("topic_strength") >= min_strength) & (F.col("topic_margin") >= min_margin))
        .alias("is_core_topic_member"))


def topic_summary(assigned: DataFrame) -> DataFrame:
    return assigned.groupBy("analysis_pool_role", "dominant_topic").agg(
        F.count(F.lit(1)).alias("document_count"),
        F.sum("sampled_review_count").cast("bigint").alias("review_count"),
        F.avg("topic_strength").alias("mean_strength"),
        F.percentile("topic_strength", F.lit(0.5)).alias("median_strength"),
        F.avg("average_rating").alias("mean_rating"),
        F.avg("average_helpful_vote").alias("mean_helpful_vote"),
    )


def representative_documents(assigned: DataFrame, docs: DataFrame, n: int = 5, preview: int = 600) -> DataFrame:
    w = Window.partitionBy("analysis_pool_role", "dominant_topic").orderBy(
        F.col("topic_strength").desc(), "document_id")
    top = assigned.withColumn("doc_rank", F.row_number().over(w)).where(F.col("doc_rank") <= n)
    j = top.join(docs.select("document_id", "aggregated_text"), "document_id", "left")
    return j.select("analysis_pool_role", "dominant_topic", F.col("doc_rank").cast("int"), "document_id",
                    "topic_strength", F.substring("aggregated_text", 1, preview).alias("text_preview"))


def topic_profiles(assigned: DataFrame, top_terms: DataFrame, view: DataFrame, shown: int = 5, preview: int = 600) -> DataFrame:
    """What each topic with documents is about, per role: heaviest terms, sizes and means, and its strongest documents.

    ``top_terms`` are the topics' ranked terms, and ``view`` holds the tokens that the topics were fitted on. The strongest
    documents come with the first ``preview`` characters of these; of equally strong ones, lower ids come first.
    """
    group = ["analysis_pool_role", "dominant_topic"]
    order = Window.partitionBy(*group).orderBy(
        F.col("topic_strength").desc(), F.col("document_id").try_cast("bigint"), "document_id")
    words = F.filter(split_tokens(F.col("view_text")), lambda t: t != BOUNDARY)
    texts = view.select("document_id", F.substring(F.array_join(words, " "), 1, preview).alias("_text"))
    best = assigned.select(*group, "topic_strength", "document_id").withColumn("_place", F.row_number().over(order)) \
        .where(F.col("_place") <= shown).join(texts, "document_id", "left") \
        .groupBy(*group).agg(F.array_sort(F.collect_list(F.struct("_place", "document_id", "_text"))).alias("_best"))
    terms = top_terms.groupBy(F.col("topic").alias("dominant_topic")) \
        .agg(F.array_sort(F.collect_list(F.struct("term_rank", "term"))).alias("_terms"))
    return topic_summary(assigned).join(best, group).join(terms, "dominant_topic", "left").select(
        "analysis_pool_role", F.col("dominant_topic").alias("topic"),
        F.coalesce(F.col("_terms.term"), F.array().cast("array<string>")).alias("top_terms"), "document_count", "review_count",
        "mean_strength", "median_strength", "mean_rating", "mean_helpful_vote",
        F.col("_best.document_id").alias("representative_documents"),
        F.transform("_best._text", lambda t: F.coalesce(t, F.lit(""))).alias("text_previews"))


def topic_overlap(top_terms: DataFrame) -> DataFrame:
    """Jaccard similarity of each topic's listed terms with every other topic (k x k, k bounded)."""
    sets = top_terms.groupBy("topic").agg(F.collect_set("term").alias("s"))
    a, b = sets.alias("a"), sets.alias("b")
    pairs = a.join(F.broadcast(b), F.col("a.topic") != F.col("b.topic"))
    inter = F.size(F.array_intersect("a.s", "b.s"))
    union = F.size(F.array_union("a.s", "b.s"))
    jac = F.when(union > 0, inter / union).otherwise(F.lit(0.0))
    p = pairs.select(F.col("a.topic").alias("topic"), F.col("b.topic").alias("other"), jac.alias("j"))
    w = Window.partitionBy("topic").orderBy(F.col("j").desc(), "other")
    best = p.withColumn("_r", F.row_number().over(w)).where("_r = 1").select(
        "topic", F.col("other").alias("most_similar_topic"))
    agg = p.groupBy("topic").agg(F.max("j").alias("max_jaccard"), F.avg("j").alias("mean_jaccard"))
    return agg.join(best, "topic").select("topic", "max_jaccard", "mean_jaccard",
                                          F.col("most_similar_topic").cast("int"))


def _role_totals(assigned: DataFrame) -> DataFrame:
    return assigned.agg(
        F.count_if(F.col("analysis_pool_role") == ROLE_D).alias("_nd"),
        F.count_if(F.col("analysis_pool_role") == ROLE_S).alias("_ns"),
        F.sum(F.when(F.col("analysis_pool_role") == ROLE_D, F.col("sampled_review_count"))).alias("_rd"),
        F.sum(F.when(F.col("analysis_pool_role") == ROLE_S, F.col("sampled_review_count"))).alias("_rs"))


def topic_cohort_lift(assigned: DataFrame) -> DataFrame:
    t = assigned.groupBy("dominant_topic").agg(
        F.count_if(F.col("analysis_pool_role") == ROLE_D).alias("dd"),
        F.count_if(F.col("analysis_pool_role") == ROLE_S).alias("ds"),
        F.sum(F.when(F.col("analysis_pool_role") == ROLE_D, F.col("sampled_review_count"))).alias("rd"),
        F.sum(F.when(F.col("analysis_pool_role") == ROLE_S, F.col("sampled_review_count"))).alias("rs"))
    j = with_scalars(t, _role_totals(assigned))

    def share(n: str, tot: str, present: str) -> Column:
        return F.when(F.col(present) > 0, F.col(n).cast("double") / F.col(tot))

    dsd, dss = share("dd", "_nd", "dd"), share("ds", "_ns", "ds")
    rsd, rss = share("rd", "_rd", "dd"), share("rs", "_rs", "ds")
    return j.select(F.col("dominant_topic").alias("topic"), dsd.alias("doc_share_d"), dss.alias("doc_share_s"),
                    rsd.alias("review_share_d"), rss.alias("review_share_s"),
                    lift(dsd, dss).alias("doc_lift"), lift(rsd, rss).alias("review_lift"),
                    (dsd - dss).alias("doc_share_gap"))


def assignment_confidence(assigned: DataFrame, low_margin: float = 0.015) -> DataFrame:
    return assigned.groupBy("analysis_pool_role", "dominant_topic").agg(
        F.count(F.lit(1)).alias("document_count"),
        F.avg("topic_strength").alias("mean_strength"),
        F.percentile("topic_strength", F.lit(0.5)).alias("median_strength"),
        F.avg("topic_margin").alias("mean_margin"),
        F.percentile("topic_margin", F.lit(0.5)).alias("median_margin"),
        F.count_if(F.col("topic_margin") < low_margin).alias("low_margin_count"),
        F.avg(F.col("is_core_topic_member").cast("double")).alias("core_ratio"),
    ).withColumn("low_margin_ratio", F.col("low_margin_count") / F.col("document_count")).select(
        "analysis_pool_role", "dominant_topic", "document_count", "mean_strength", "median_strength",
        "mean_margin", "median_margin", "low_margin_count", "low_margin_ratio", "core_ratio")


def clipping_bias(assigned: DataFrame, clipped: DataFrame) -> DataFrame:
    j = assigned.join(clipped.select("document_id", "was_clipped"), "document_id", "left")
    c = F.coalesce(F.col("was_clipped"), F.lit(False))
    g = j.groupBy("analysis_pool_role", "dominant_topic").agg(
        F.count(F.lit(1)).alias("document_count"), F.count_if(c).alias("clipped_count"))
    w = Window.partitionBy("analysis_pool_role")
    return g.select("*", (F.col("clipped_count") / F.col("document_count")).alias("clipped_share"),
                    (F.sum("clipped_count").over(w) / F.sum("document_count").over(w)).alias("role_clipped_share"))


def segment_eligibility(assigned: DataFrame, min_docs: int = 25, min_reviews: int = 3000) -> DataFrame:
    keys = ["dominant_topic", "price_band", "issue_priority_level"]
    role = F.col("analysis_pool_role")
    g = assigned.groupBy(*keys).agg(
        F.count_if(role == ROLE_D).alias("documents_d"), F.count_if(role == ROLE_S).alias("documents_s"),
        F.coalesce(F.sum(F.when(role == ROLE_D, F.col("sampled_review_count"))), F.lit(0)).alias("reviews_d"),
        F.coalesce(F.sum(F.when(role == ROLE_S, F.col("sampled_review_count"))), F.lit(0)).alias("reviews_s"))
    ok = ((F.col("documents_d") >= min_docs) & (F.col("documents_s") >= min_docs)
          & (F.col("reviews_d") >= min_reviews) & (F.col("reviews_s") >= min_reviews))
    g = g.withColumn("is_segment_reporting_eligible", ok)
    w = Window.partitionBy("dominant_topic")
    return g.select(*keys, *[F.col(c).cast("bigint") for c in ("documents_d", "documents_s", "reviews_d", "reviews_s")],
                    "is_segment_reporting_eligible",
                    F.avg(F.col("is_segment_reporting_eligible").cast("double")).over(w).alias("eligible_cell_ratio"))


def soft_topic_share(weights: DataFrame, docs: DataFrame) -> DataFrame:
    j = weights.join(docs.select("document_id", "analysis_pool_role"), "document_id")
    role = F.col("analysis_pool_role")
    t = j.groupBy("topic").agg(F.sum(F.when(role == ROLE_D, F.col("weight"))).alias("sd"),
                               F.sum(F.when(role == ROLE_S, F.col("weight"))).alias("ss"))
    w = Window.partitionBy()
    td, ts = F.sum("sd").over(w), F.sum("ss").over(w)
    d = F.when(td > 0, F.coalesce(F.col("sd"), F.lit(0.0)) / td)
    s = F.when(ts > 0, F.coalesce(F.col("ss"), F.lit(0.0)) / ts)
    out = t.select("topic", d.alias("soft_share_d"), s.alias("soft_share_s"))
    return out.select("*", lift(F.col("soft_share_d"), F.col("soft_share_s")).alias("soft_lift"),
                      (F.col("soft_share_d") - F.col("soft_share_s")).alias("soft_gap"))


def topic_breadth(assigned: DataFrame) -> DataFrame:
    d = assigned.where(F.col("analysis_pool_role") == ROLE_D)
    cells = d.groupBy("dominant_topic", "price_band", "issue_priority_level").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("dominant_topic")
    cells = cells.withColumn("share", F.col("n") / F.sum("n").over(w))
    g = cells.groupBy(F.col("dominant_topic").alias("topic")).agg(
        F.sum("n").cast("bigint").alias("document_count"),
        F.count_if(F.col("share") > 0).alias("cell_count"),
        F.count_if(F.col("share") >= 0.05).alias("cells_share_05"),
        F.count_if(F.col("share") >= 0.10).alias("cells_share_10"),
        F.max("share").alias("max_cell_share"),
        F.sum(F.col("share") * F.col("share")).alias("hhi"))
    label = F.when(F.col("hhi") >= 0.25, "Concentrated").when(F.col("cells_share_05") >= 6, "Broad") \
        .otherwise("Moderate")
    return g.withColumn("breadth_label", label)


EXPOSURE_DIMS = {"price_band": PRICE_BANDS, "issue_priority_level": PRIORITY_LEVELS}


def topic_exposure(assigned: DataFrame) -> DataFrame:
    parts = []
    topics = assigned.select(F.col("dominant_topic").alias("topic")).distinct()
    role = F.col("analysis_pool_role")
    for dim, values in EXPOSURE_DIMS.items():
        grid = topics.select("topic", F.explode(F.array(*[F.lit(v) for v in values])).alias("value"))
        tot = assigned.groupBy(F.col("dominant_topic").alias("topic")).agg(
            F.count_if(role == ROLE_D).alias("_td"), F.count_if(role == ROLE_S).alias("_ts"))
        cell = assigned.groupBy(F.col("dominant_topic").alias("topic"), F.col(dim).alias("value")).agg(
            F.count_if(role == ROLE_D).alias("_cd"), F.count_if(role == ROLE_S).alias("_cs"))
        j = grid.join(tot, "topic", "left").join(cell, ["topic", "value"], "left")
        sd = F.when(F.col("_td") > 0, F.coalesce(F.col("_cd"), F.lit(0)) / F.col("_td"))
        ss = F.when(F.col("_ts") > 0, F.coalesce(F.col("_cs"), F.lit(0)) / F.col("_ts"))
        parts.append(j.select(F.lit(dim).alias("dim"), "topic", "value", sd.alias("share_d"), ss.alias("share_s")))
    out = parts[0].unionByName(parts[1])
    return out.withColumn("lift", lift(F.col("share_d"), F.col("share_s")))


def topic_tilt(assigned: DataFrame, towards: float = 1.08, away: float = 0.92) -> DataFrame:
    """How far each topic's dissatisfied documents lean to premium and priority-review products, against satisfied ones.

    A role without documents in the topic has no share, and then there is no lift and no tilt.
    """
    role = F.col("analysis_pool_role")

    def share(who: str, what: Column) -> Column:
        n = F.count_if(role == who)
        return F.when(n > 0, F.count_if((role == who) & what) / n)

    def label(x: str, more: str, less: str) -> Column:
        return F.when(F.col(x) >= towards, more).when(F.col(x) <= away, less).when(F.col(x).isNotNull(), "Balanced")

    premium = F.col("price_band").isin("Premium", "Very premium")
    priority = F.col("issue_priority_level") == "Priority review"
    shares = assigned.groupBy(F.col("dominant_topic").alias("topic")).agg(
        share(ROLE_D, premium).alias("premium_share_d"), share(ROLE_S, premium).alias("premium_share_s"),
        share(ROLE_D, priority).alias("priority_share_d"), share(ROLE_S, priority).alias("priority_share_s"))
    lifts = shares.withColumn("premium_lift", lift(F.col("premium_share_d"), F.col("premium_share_s"))) \
        .withColumn("priority_lift", lift(F.col("priority_share_d"), F.col("priority_share_s")))
    return lifts.select(
        "topic", "premium_share_d", "premium_share_s", "premium_lift",
        label("premium_lift", "Premium-tilted", "Non-premium-tilted").alias("premium_tilt"),
        "priority_share_d", "priority_share_s", "priority_lift",
        label("priority_lift", "Priority-product-tilted", "Monitor-product-tilted").alias("priority_tilt"))


def topic_phrases(phrase_tf: DataFrame, phrases: DataFrame, assigned: DataFrame, k: int = 12,
                  min_df_d: int = 20, min_df: int = 30, min_gap: float = 0.015) -> tuple[DataFrame, DataFrame]:
    """Accepted separating phrases per topic present in both roles; returns (all accepted, top k).

    ``phrase_tf`` lists the phrases of each document, or how many documents of each topic and role hold a phrase.
    """
    role = F.col("analysis_pool_role")
    sizes = assigned.groupBy("dominant_topic").agg(F.count_if(role == ROLE_D).alias("_nd"),
                                                   F.count_if(role == ROLE_S).alias("_ns")) \
        .where((F.col("_nd") > 0) & (F.col("_ns") > 0))
    hits = phrase_tf.join(phrases.select("term"), "term", "left_semi")
    if "document_id" in hits.columns:
        hits = hits.join(assigned.select("document_id", "dominant_topic", "analysis_pool_role"), "document_id") \
            .withColumn("document_frequency", F.lit(1))

    def documents(who: str) -> Column:
        return F.sum(F.when(role == who, F.col("document_frequency")).otherwise(0))

    c = hits.groupBy("dominant_topic", "term").agg(documents(ROLE_D).alias("df_d"), documents(ROLE_S).alias("df_s"))
    j = c.join(F.broadcast(sizes), "dominant_topic")
    rd, rs = F.col("df_d") / F.col("_nd"), F.col("df_s") / F.col("_ns")
    j = j.select(F.col("dominant_topic").alias("topic"), F.col("term").alias("phrase"),
                 F.col("df_d").cast("bigint"), F.col("df_s").cast("bigint"),
                 lift(rd, rs).alias("lift"), (rd - rs).alias("gap"))
    accepted = j.where((F.col("df_d") >= min_df_d) & (F.col("df_d") + F.col("df_s") >= min_df)
                       & (F.col("gap") >= min_gap))
    w = Window.partitionBy("topic").orderBy(F.col("lift").desc(), F.col("gap").desc(), F.col("df_d").desc(), "phrase")
    top = accepted.withColumn("phrase_rank", F.row_number().over(w)).where(F.col("phrase_rank") <= k) \
        .select("topic", F.col("phrase_rank").cast("int"), "phrase", "df_d", "df_s", "lift", "gap")
    return accepted, top


def phrase_families(accepted: DataFrame, lex: Lexicon, dominant_share: float = 0.40) -> DataFrame:
    spark = accepted.sparkSession
    fams = spark.createDataFrame([(f, t) for f, ts in lex.families.items() for t in ts], "family string, word string")
    words = accepted.select("topic", "phrase", "gap", F.explode(F.array_distinct(F.split("phrase", " "))).alias("word"))
    member = words.join(F.broadcast(fams), "word").select("topic", "phrase", "gap", "family").distinct()
    per = member.groupBy("topic", "family").agg(F.count(F.lit(1)).alias("phrase_count"), F.sum("gap").alias("gap_sum"))
    topics = accepted.groupBy("topic").agg(F.sum("gap").alias("_total"))
    grid = topics.select("topic", "_total", F.explode(F.array(*[F.lit(f) for f in sorted(lex.families)]))
                         .alias("family"))
    j = grid.join(per, ["topic", "family"], "left")
    gs = F.coalesce(F.col("gap_sum"), F.lit(0.0))
    j = j.select("topic", "family", F.coalesce(F.col("phrase_count"), F.lit(0)).cast("bigint").alias("phrase_count"),
                 gs.alias("gap_sum"), F.when(F.col("_total") != 0, gs / F.col("_total")).otherwise(F.lit(0.0))
                 .alias("gap_share"))
    w = Window.partitionBy("topic").orderBy(F.col("gap_share").desc(), "family")
    best = j.withColumn("_r", F.row_number().over(w)).where("_r = 1").select(
        "topic", F.when(F.col("gap_share") >= dominant_share, F.col("family")).otherwise("Mixed")
        .alias("dominant_family"))
    return j.join(best, "topic")


SIGNAL_PROFILES = {"broad": (1.15, 1.08), "root_cause": (1.12, 1.05), "product_cause": (1.12, 1.05)}


def topic_scorecard(lifts: DataFrame, breadth: DataFrame, confidence: DataFrame, measures: list[DataFrame],
                    view: str = "broad") -> DataFrame:
    """One row per topic joining lift, breadth, confidence and further ``measures`` by topic, with their labels."""
    strong, moderate = SIGNAL_PROFILES.get(view, SIGNAL_PROFILES["broad"])
    conf = confidence.where(F.col("analysis_pool_role") == ROLE_D).select(
        F.col("dominant_topic").alias("topic"), "mean_margin", "low_margin_ratio", "core_ratio")
    j = lifts.join(breadth, "topic", "left").join(conf, "topic", "left")
    for measure in measures:
        j = j.join(measure, "topic", "left")
    signal = F.when(F.col("doc_lift") >= strong, "Strong").when(F.col("doc_lift") >= moderate, "Moderate") \
        .otherwise("Weak")
    if view == "broad":
        confl = F.when((F.col("mean_margin") >= 0.06) & (F.col("low_margin_ratio") <= 0.25), "High") \
            .when((F.col("mean_margin") >= 0.04) & (F.col("low_margin_ratio") <= 0.35), "Moderate").otherwise("Watch")
    else:
        confl = F.when((F.col("mean_margin") >= 0.06) & (F.col("core_ratio") >= 0.60), "High") \
            .when((F.col("mean_margin") >= 0.04) & (F.col("core_ratio") >= 0.45), "Moderate").otherwise("Watch")
    rank = F.when(signal == "Strong", 1).when(signal == "Moderate", 2).otherwise(3)
    return j.select(F.lit(view).alias("view"), "*", signal.alias("signal_label"), confl.alias("confidence_label"),
                    rank.alias("_signal_rank")).orderBy("_signal_rank", F.col("doc_lift").desc_nulls_last(), "topic") \
        .drop("_signal_rank")


ROOT_CAUSE_FAMILIES = ("failure", "compatibility", "connectivity", "durability", "audio_visual")
REMEDY_FAMILIES = ("transaction",)


def evaluate_drivers(families: DataFrame, scorecard: DataFrame, eligibility: DataFrame, soft: DataFrame,
                     heavy: float = 0.60, min_eligible: float = 0.75, min_docs: int = 800) -> DataFrame:
    """Root-cause against remedy phrase share per topic, candidate gate and driver status."""
    g = families.groupBy("topic").agg(
        F.sum(F.when(F.col("family").isin(*ROOT_CAUSE_FAMILIES), F.col("gap_sum"))).alias("root_cause_gap"),
        F.sum(F.when(F.col("family").isin(*REMEDY_FAMILIES), F.col("gap_sum"))).alias("remedy_gap"))
    tot = F.coalesce(F.col("root_cause_gap"), F.lit(0.0)) + F.coalesce(F.col("remedy_gap"), F.lit(0.0))
    g = g.select("topic", "root_cause_gap", "remedy_gap",
                 F.when(tot > 0, F.col("root_cause_gap") / tot).alias("root_cause_share"),
                 F.when(tot > 0, F.col("remedy_gap") / tot).alias("remedy_share"))
    elig = eligibility.groupBy(F.col("dominant_topic").alias("topic")).agg(
        F.max("eligible_cell_ratio").alias("eligible_cell_ratio"))
    sc = scorecard.select("topic", "doc_lift", "confidence_label", "document_count")
    j = sc.join(g, "topic", "left").join(elig, "topic", "left").join(soft.select("topic", "soft_lift"), "topic", "left")
    signal = F.when((F.col("doc_lift") >= 1.12) & (F.col("soft_lift") >= 1.08), "Strong") \
        .when((F.col("doc_lift") >= 1.05) & (F.col("soft_lift") >= 1.03), "Moderate").otherwise("Weak")
    mix = F.when(F.col("root_cause_share") >= heavy, "Root-cause heavy") \
        .when(F.col("remedy_share") >= heavy, "Remedy-heavy").otherwise("Mixed")
    candidate = F.coalesce((F.col("eligible_cell_ratio") >= min_eligible) & (F.col("document_count") >= min_docs)
                           & (F.col("confidence_label") != "Watch"), F.lit(False))
    status = (F.when(candidate & (signal == "Strong") & (mix == "Root-cause heavy"), "Root-cause dominant")
              .when(candidate & signal.isin("Strong", "Moderate") & (mix == "Mixed"), "Mixed")
              .when(candidate & (mix == "Remedy-heavy"), "Remedy-heavy").otherwise("Watch"))
    return j.select("topic", "doc_lift", "soft_lift", "root_cause_share", "remedy_share", signal.alias("driver_signal"),
                    mix.alias("driver_mix"), candidate.alias("is_driver_candidate"), status.alias("driver_status"))


def compare_views(per_view: dict[str, tuple[DataFrame, DataFrame]]) -> DataFrame:
    """Topic count, dissatisfied documents, maximum and median document lift per view."""
    parts = []
    for view, (lifts, assigned) in per_view.items():
        lv = lifts.where(F.col("doc_lift").isNotNull()).agg(
            F.max("doc_lift").alias("max_doc_lift"), F.percentile("doc_lift", F.lit(0.5)).alias("median_doc_lift"))
        tc = lifts.agg(F.count(F.lit(1)).cast("bigint").alias("topic_count"))
        dd = assigned.agg(F.count_if(F.col("analysis_pool_role") == ROLE_D).cast("bigint").alias("d_document_count"))
        parts.append(with_scalars(with_scalars(tc, dd), lv).select(
            F.lit(view).alias("view"), "topic_count", "d_document_count", "max_doc_lift", "median_doc_lift"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
