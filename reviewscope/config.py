"""Thresholds and settings. Every number is a default that callers may override."""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class ReadinessCutoffs:
    """High and moderate cut-offs of each scope's readiness ratio."""

    general: tuple[float, float] = (0.98, 0.95)
    text: tuple[float, float] = (0.80, 0.65)
    price: tuple[float, float] = (0.70, 0.50)
    content: tuple[float, float] = (0.80, 0.50)


@dataclass(frozen=True)
class MonthThresholds:
    low: int = 250
    eligible: int = 1_000
    high_confidence: int = 10_000


@dataclass(frozen=True)
class ProductThresholds:
    floor: int = 100
    eligible: int = 250
    high_confidence: int = 1_000
    very_high: int = 5_000


@dataclass(frozen=True)
class TrustThresholds:
    moderate: int = 10_000
    high: int = 100_000


@dataclass(frozen=True)
class SamplingSettings:
    category: str = "electronics"
    reviews_per_group: int = 25
    groups_per_stratum: int = 25
    stratum_capacity: int = 50_000
    budget: int = 2_000_000
    chunk_size: int = 250


@dataclass(frozen=True)
class CorpusSettings:
    """Document cleaning, vectorising and topic-model settings."""

    max_run: int = 2
    clip_keep: int = 120
    clip_above: int = 140
    usable_min_chars: int = 100
    usable_min_reviews: int = 25
    sample_per_cell: int = 400
    seed: int = 42
    ngram_min_df: int = 10
    phrase_n: tuple[int, int] = (2, 3)
    phrase_min_df: int = 20
    phrase_max_df_ratio: float = 0.20
    phrase_max_features: int = 40_000
    tfidf_min_df: int = 25
    tfidf_max_df_ratio: float = 0.35
    tfidf_max_features: int = 30_000
    topics: int = 15
    max_iter: int = 400
    sweep_topics: tuple[int, ...] = (10, 12, 15, 18)
    theme_min_reviews: int = 2
    positive_sample: int = 50
    negative_sample: int = 20


@dataclass(frozen=True)
class Settings:
    readiness: ReadinessCutoffs = field(default_factory=ReadinessCutoffs)
    months: MonthThresholds = field(default_factory=MonthThresholds)
    products: ProductThresholds = field(default_factory=ProductThresholds)
    trust: TrustThresholds = field(default_factory=TrustThresholds)
    sampling: SamplingSettings = field(default_factory=SamplingSettings)
    corpus: CorpusSettings = field(default_factory=CorpusSettings)
    long_review_chars: int = 250


DEFAULT = Settings()
