"""The term lexicon and theme rules as small, bounded configuration.

Both tables are fixed-size policy tables (a few hundred rows). They are read
once on the driver and compiled into literal Column
expressions, so every rule runs JVM-side inside the text jobs.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Lexicon:
    rewrites: list[tuple[str, str, str]] = field(default_factory=list)  # (kind, term, replacement) in seq order
    drop_tokens: list[str] = field(default_factory=list)
    lemmas: dict[str, str] = field(default_factory=dict)
    stops: list[str] = field(default_factory=list)
    protected: list[str] = field(default_factory=list)
    families: dict[str, list[str]] = field(default_factory=dict)

    def family_terms(self, *names: str) -> list[str]:
        out: list[str] = []
        for n in names:
            for t in self.families.get(n, []):
                if t not in out:
                    out.append(t)
        return out


def load_lexicon(df: DataFrame) -> Lexicon:
    rows = sorted(df.select("seq", "kind", "term", "replacement").collect(),
                  key=lambda r: r["seq"])
    rewrites, drops, stops, protected = [], [], [], []
    lemmas: dict[str, str] = {}
    families: dict[str, list[str]] = {}
    for r in rows:
        kind, term, repl = r["kind"], r["term"], r["replacement"]
        if kind in ("contraction", "spelling", "phrase"):
            rewrites.append((kind, term, repl or ""))
        elif kind == "drop_token":
            drops.append(term)
        elif kind == "lemma":
            if repl is not None:  # a lemma row without a target lemmatises nothing
                lemmas[term] = repl
        elif kind == "stop":
            stops.append(term)
        elif kind == "protected":
            protected.append(term)
        elif kind == "family":
            if repl is None:  # a term without a family name belongs to no family
                continue
            families.setdefault(repl, [])
            if term not in families[repl]:
                families[repl].append(term)
    return Lexicon(rewrites, drops, lemmas, stops, protected, families)


@dataclass(frozen=True)
class ThemeRule:
    bucket_name: str
    display_order: int
    match_rank: int
    title_terms: list[str]
    review_terms: list[str]
    failure_terms: list[str]
    exclude_terms: list[str]
    title_only: bool
    precision_target: float


def load_rules(df: DataFrame) -> list[ThemeRule]:
    rows = df.collect()
    rules = [
        ThemeRule(r["bucket_name"], int(r["display_order"]), int(r["match_rank"]), list(r["title_terms"] or []),
                  list(r["review_terms"] or []), list(r["failure_terms"] or []), list(r["exclude_terms"] or []),
                  bool(r["title_only"]), float(r["precision_target"]))
        for r in rows
    ]
    return sorted(rules, key=lambda r: (r.display_order, r.bucket_name))
