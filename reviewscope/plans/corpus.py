"""Stages from the general scope to documents, themes and topic models.

``CorpusStages`` extends the analysis stages with the text foundation of one
category, the corpus preparation of its modelling-ready documents, the
rule-based themes and the topic study. Sampled documents, review units and
rule matches are written to the stage folder when one is set, so that every
job downstream reads them instead of re-running sampling or matching.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewscope.operators import issue_briefs as IB
from reviewscope.operators import nmf as NMF
from reviewscope.operators import sampling as S
from reviewscope.operators import terms as V
from reviewscope.operators import text as T
from reviewscope.operators import themes as K
from reviewscope.operators import topics as TP
from reviewscope.operators.lexicon import load_lexicon, load_rules
from reviewscope.plans.stages import CategoryStages, ReviewStages

VIEWS = ("broad", "root_cause", "product_cause")


class CorpusStages(ReviewStages):
    """Text foundation, corpus, theme and topic stages for ``settings.sampling.category``."""

    @property
    def c(self):
        return self.settings.corpus

    # -- text foundation -------------------------------------------------------
    @cached_property
    def of_category(self) -> ReviewStages:
        """Stages that hold the category's reviews and products: those of all categories if they are stored, else its own."""
        if self.stage_root is not None and self.finished("review_product_analysis_base"):
            return self
        return CategoryStages(self.spark, self.root, self.settings.sampling.category, self.settings, self.stage_root)

    @cached_property
    def review_tokens(self) -> DataFrame:
        return S.tokenize_reviews(self.of_category.general, self.settings.sampling.category)

    @cached_property
    def text_foundation(self) -> DataFrame:
        return self.materialize(S.text_foundation(self.review_tokens, self.of_category.issue_priority), "text_foundation")

    @cached_property
    def text_modeling_scope(self) -> DataFrame:
        return S.modeling_scope(self.text_foundation)

    @cached_property
    def strata(self) -> DataFrame:
        return S.allocate_strata(self.text_modeling_scope, self.settings.sampling)

    @cached_property
    def sample(self) -> DataFrame:
        return S.sample_reviews(self.text_modeling_scope, self.strata, self.settings.sampling)

    @cached_property
    def text_documents(self) -> DataFrame:
        docs = S.build_documents(self.sample, self.text_modeling_scope, self.of_category.products_base,
                                 self.settings.sampling.category, self.settings.sampling.chunk_size)
        return self.materialize(docs, "text_documents")

    @cached_property
    def documents(self) -> DataFrame:
        return self.materialize(S.cap_documents(self.text_documents, self.strata), "modeling_ready_documents")

    # -- corpus preparation ----------------------------------------------------------
    @cached_property
    def lexicon(self):
        return load_lexicon(self.term_lexicon)

    @cached_property
    def rules(self):
        return load_rules(self.theme_rule)

    @cached_property
    def usable(self) -> DataFrame:
        return T.usable_documents(self.documents, self.c.usable_min_chars, self.c.usable_min_reviews)

    @cached_property
    def normalized(self) -> DataFrame:
        return T.normalize_corpus(self.documents, self.lexicon)

    @cached_property
    def collapsed(self) -> DataFrame:
        return T.collapse_repeats(self.documents, self.c.max_run)

    @cached_property
    def clipped(self) -> DataFrame:
        return self.materialize(T.clip_documents(self.collapsed, self.c.clip_keep, self.c.clip_above), "clipped_documents")

    @cached_property
    def tokens(self) -> DataFrame:
        return self.materialize(T.modeling_tokens(self.clipped, self.lexicon), "modeling_tokens")

    @cached_property
    def views(self) -> DataFrame:
        return T.cause_views(self.tokens, self.lexicon)

    def view(self, name: str) -> DataFrame:
        """The tokens of one view, stored because every count and vector of the view reads them."""
        return self.memo(("view", name), lambda: self.materialize(
            T.cause_views(self.tokens, self.lexicon, [name]), f"view_{name}"))

    def per_view(self, build: Callable[[str], DataFrame]) -> dict[str, DataFrame]:
        """What ``build`` returns for each view, all views at the same time.

        A topic model takes many short jobs that leave cores idle, and those of another view fill them. The stages that
        the views share are stored first.
        """
        _ = self.lexicon, self.documents, self.clipped, self.tokens
        with ThreadPoolExecutor(len(VIEWS)) as pool:
            return dict(zip(VIEWS, pool.map(inheritable_thread_target(self.spark)(build), VIEWS)))

    # -- themes ------------------------------------------------------------------------
    @cached_property
    def units(self) -> DataFrame:
        return K.review_units(self.clipped, self.views, self.documents, self.lexicon)

    @cached_property
    def matches(self) -> DataFrame:
        return self.materialize(K.match_themes(self.units, self.rules), "theme_matches")

    @cached_property
    def pairs(self) -> DataFrame:
        return K.theme_pairs(self.matches, self.rules, self.c.theme_min_reviews)

    @cached_property
    def doc_themes(self) -> DataFrame:
        return K.document_themes(self.matches, self.pairs)

    @cached_property
    def low_rated_themes(self) -> DataFrame:
        return self.materialize(IB.low_rated_themes(self.review_tokens, self.rules), "low_rated_themes")

    # -- terms and topics --------------------------------------------------------------------
    def view_tf(self, view: str = "broad", terms: DataFrame | None = None) -> DataFrame:
        return V.term_frequencies(self.view(view), 1, 2, terms=terms)

    def view_terms(self, view: str = "broad") -> DataFrame:
        """Words and word pairs of the view with their document and corpus frequencies."""
        view_text = self.view(view)
        return V.frequent_terms(V.term_counts(view_text, 1, 2, min_df=self.c.ngram_min_df), view_text.count(),
                                self.c.ngram_min_df)

    def phrases(self, view: str = "broad") -> DataFrame:
        def count() -> DataFrame:
            counts = V.term_counts(self.view(view), *self.c.phrase_n, min_df=self.c.phrase_min_df)
            return V.frequent_terms(counts, self.view(view).count(), self.c.phrase_min_df, self.c.phrase_max_df_ratio,
                                    self.c.phrase_max_features)

        return self.memo(("phrases", view), lambda: self.stored(f"phrases_{view}", count))

    def phrase_tf(self, view: str = "broad") -> DataFrame:
        """How many documents of each topic and role hold each of the view's phrases."""
        def count() -> DataFrame:
            group = ["dominant_topic", "analysis_pool_role"]
            texts = self.view(view).select("document_id", "view_text") \
                .join(self.assigned(view).select("document_id", *group), "document_id")
            return V.group_frequencies(texts, group, self.phrases(view), *self.c.phrase_n)

        return self.memo(("phrase_tf", view), lambda: self.stored(f"topic_phrase_counts_{view}", count))

    def d_documents(self) -> DataFrame:
        return self.documents.where(F.col("analysis_pool_role") == S.ROLE_BY_COHORT["Dissatisfaction"])

    def view_roles(self, view: str = "broad") -> DataFrame:
        """The documents of one view with their analysis role."""
        return self.view(view).select("document_id").join(
            self.documents.select("document_id", "analysis_pool_role"), "document_id")

    def vocabulary(self, view: str = "broad") -> DataFrame:
        def fit() -> DataFrame:
            fit_docs = self.view(view).join(self.d_documents().select("document_id"), "document_id", "left_semi")
            return V.fit_tfidf(fit_docs, self.c.tfidf_min_df, self.c.tfidf_max_df_ratio, self.c.tfidf_max_features)

        return self.memo(("vocabulary", view), lambda: self.stored(f"tfidf_vocabulary_{view}", fit))

    def terms(self, view: str = "broad") -> list[str]:
        """The vocabulary in the order of the document vectors."""
        return self.memo(("terms", view), lambda: sorted(self.vocabulary(view).select("term").toPandas()["term"]))

    def vectors(self, view: str = "broad") -> DataFrame:
        return self.memo(("vectors", view), lambda: self.stored(
            f"tfidf_vectors_{view}", lambda: V.tfidf_vectors(self.view(view), self.vocabulary(view))))

    def tfidf(self, view: str = "broad") -> DataFrame:
        return V.vector_weights(self.vectors(view), self.terms(view))

    def fit_vectors(self, view: str = "broad") -> DataFrame:
        """Vectors of the dissatisfied documents, which the topic models are fitted on."""
        return self.vectors(view).join(self.d_documents().select("document_id"), "document_id", "left_semi")

    def models(self, counts: Sequence[int], view: str = "broad") -> dict[int, NMF.NMFModel]:
        return NMF.fit_vectors(self.fit_vectors(view), self.terms(view), counts, self.c.seed, self.c.max_iter)

    def model(self, view: str = "broad") -> NMF.NMFModel:
        return self.memo(("model", view), lambda: self.models([self.c.topics], view)[self.c.topics])

    def topic_weights(self, view: str = "broad") -> DataFrame:
        return self.memo(("weights", view), lambda: self.stored(
            f"topic_weights_{view}", lambda: NMF.project_vectors(self.vectors(view), [self.model(view)]).drop("topic_count")))

    def loadings(self, view: str = "broad") -> DataFrame:
        return self.memo(("loadings", view), lambda: self.stored(
            f"loadings_{view}", lambda: self.model(view).loadings(self.spark)))

    def top_terms(self, view: str = "broad") -> DataFrame:
        return NMF.top_terms(self.loadings(view), 15)

    def assigned(self, view: str = "broad") -> DataFrame:
        return self.memo(("assigned", view), lambda: self.materialize(
            TP.assign_topics(self.topic_weights(view), self.documents), f"topic_assignments_{view}"))

    def topic_phrases(self, view: str = "broad") -> tuple[DataFrame, DataFrame]:
        return TP.topic_phrases(self.phrase_tf(view), self.phrases(view), self.assigned(view))

    def phrase_families(self, view: str = "broad") -> DataFrame:
        return self.memo(("families", view), lambda: self.materialize(
            TP.phrase_families(self.topic_phrases(view)[0], self.lexicon), f"phrase_families_{view}"))

    def scorecard(self, view: str = "broad") -> DataFrame:
        """All measures of the view's topics; a topic without separating phrases has no dominant family."""
        a = self.assigned(view)
        topic = F.col("dominant_topic").alias("topic")
        measures = [
            TP.topic_tilt(a),
            TP.segment_eligibility(a).groupBy(topic).agg(F.max("eligible_cell_ratio").alias("eligible_cell_ratio")),
            TP.soft_topic_share(self.topic_weights(view), self.documents),
            TP.topic_overlap(self.top_terms(view)),
            self.phrase_families(view).select("topic", "dominant_family").distinct(),
            TP.clipping_bias(a, self.clipped).where(F.col("analysis_pool_role") == TP.ROLE_D)
            .select(topic, "clipped_share", "role_clipped_share"),
        ]
        return TP.topic_scorecard(TP.topic_cohort_lift(a), TP.topic_breadth(a), TP.assignment_confidence(a), measures, view)


class TopicStudyStages(CorpusStages):
    """The topic study on ready-made segment documents: their text is cleaned before it is clipped and split.

    Rewritten phrases such as ``stopped_working`` occur in cleaned text only.
    """

    table_prefix = "study_"

    @cached_property
    def documents(self) -> DataFrame:
        # Cleaning costs far more than moving the texts, so they are spread over all tasks first. A stated number
        # keeps adaptive execution from merging partitions that are small in bytes but long in work.
        tasks = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        return self.source("segment_document").withColumn("document_id", F.col("document_id").cast("string")) \
            .repartition(tasks, "document_id")

    @cached_property
    def normalized(self) -> DataFrame:
        return self.materialize(super().normalized, "normalized_documents")

    @cached_property
    def clipped(self) -> DataFrame:
        clean = self.normalized.withColumnRenamed("normalized_text", "collapsed_text")
        return self.materialize(T.clip_documents(clean, self.c.clip_keep, self.c.clip_above), "clipped_documents")
