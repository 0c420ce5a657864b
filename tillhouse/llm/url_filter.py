"""URL filtering with site rules and a weighted term blocklist.

A matching site rule takes precedence. Other URLs are classified by the blocklist, whose terms are all matched in a
single Aho-Corasick pass. Both the rules and the blocklist are serialized with the tasks, avoiding joins and shuffles.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import Literal, NamedTuple
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    regexp_extract,
    size,
    struct,
    translate,
    when,
)
from pyspark.sql.types import StructType

from tillhouse.llm.tasks import ship_library

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"
_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_TERM_MATCH_TYPES = {
    "strict_terms": pa.list_(pa.string()),
    "soft_terms": pa.list_(pa.string()),
    "soft_weight": pa.int64(),
}


class SiteRule(NamedTuple):
    """An allow or block rule matching URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


@dataclass(frozen=True)
class UrlTermBlocklist:
    """Blocks URLs with any ``strict`` term, or two or more distinct ``soft`` terms whose weights reach ``soft_limit``.

    Terms are matched against the full URL after percent-decoding and lowercasing. A match counts only if it has no
    adjacent letter, which avoids false positives on harmless words that contain a term.
    """

    strict: frozenset[str]
    soft: Mapping[str, int]
    soft_limit: int = 4

    def automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for term in (*self.strict, *self.soft):
            automaton.add_word(term.lower(), (term, len(term.lower())))
        automaton.make_automaton()
        return automaton

    def hits(
        self, url: str | None, automaton: ahocorasick.Automaton
    ) -> tuple[list[str], list[str], int]:
        """Return the distinct strict terms, distinct soft terms and total soft term weight for ``url``."""
        text = f" {unquote(url or '').lower()} "
        matches = automaton.iter(text, 1, len(text) - 1) if len(automaton) else ()
        matched_terms = {
            term
            for end, (term, length) in matches
            if not (text[end - length].isalpha() or text[end + 1].isalpha())
        }
        soft_terms = sorted(term for term in matched_terms if term in self.soft)
        return (
            sorted(matched_terms & self.strict),
            soft_terms,
            sum(self.soft[term] for term in soft_terms),
        )

    def blocks(self) -> Column:
        return (size("strict_terms") > 0) | (
            (size("soft_terms") > 1) & (col("soft_weight") >= self.soft_limit)
        )


# A starter blocklist for adult, gambling, piracy and pharmacy spam sites. A soft term has weight 3 if it usually
# indicates one of these topics, 2 if it is often harmless, and 1 if it is a generic marketing term. Any two topical
# terms therefore block a URL, as does a marketing term combined with a term of weight 3.
DEFAULT_TERM_BLOCKLIST = UrlTermBlocklist(
    strict=frozenset(
        {
            *(
                "camgirl",
                "camgirls",
                "hentai",
                "livesex",
                "porn",
                "porno",
                "pornos",
                "sexcam",
                "sexcams",
            ),
            *(
                "freebets",
                "freespins",
                "onlinecasino",
                "onlinecasinos",
                "onlinepoker",
                "sportsbook",
                "sportsbooks",
            ),
            *("keygen", "keygens", "warez"),
            *("cialis", "kamagra", "levitra", "viagra"),
        }
    ),
    soft={
        **dict.fromkeys(("escort", "escorts", "nsfw", "nude", "nudes", "xxx"), 3),
        **dict.fromkeys(
            (
                "bets",
                "betting",
                "blackjack",
                "casino",
                "casinos",
                "gambling",
                "pills",
                "roulette",
            ),
            3,
        ),
        **dict.fromkeys(
            ("adult", "cams", "dating", "erotic", "sex", "webcam", "webcams"), 2
        ),
        **dict.fromkeys(
            (
                "bet",
                "jackpot",
                "jackpots",
                "lottery",
                "poker",
                "slots",
                "spins",
                "wager",
            ),
            2,
        ),
        **dict.fromkeys(("crack", "cracked", "meds", "pill", "torrent", "torrents"), 2),
        **dict.fromkeys(("bonus", "bonuses", "buy", "cheap", "free", "hot", "win"), 1),
    },
)


def classify_urls(
    pages: DataFrame,
    rules: Sequence[SiteRule] = (),
    vocabulary: UrlTermBlocklist = DEFAULT_TERM_BLOCKLIST,
) -> DataFrame:
    """Return ``page_id, host, path``, the matched ``rule`` or null, the ``verdict`` and the matched terms per row.

    The host is the part of ``url`` from the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lowercased. The path
    follows it up to ``?`` or ``#``. The longest matching rule applies, and block rules take precedence on ties.

    A URL that is null or has no ``://`` has an empty host and path, so only term matches can block it. Rows are
    classified independently, so null and duplicate ids pass through. Other columns are ignored, and empty input
    produces empty output.
    """

    def match_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = vocabulary.automaton()
        for batch in batches:
            matches = [
                vocabulary.hits(url, automaton) for url in batch["url"].to_pylist()
            ]
            match_columns = pa.array(matches, pa.struct(_TERM_MATCH_TYPES)).flatten()
            yield pa.record_batch(
                [*batch.columns, *match_columns],
                [*batch.column_names, *_TERM_MATCH_TYPES],
            )

    ship_library(pages.sparkSession)
    urls = pages.select("page_id", col("url").cast("string"))
    match_schema = StructType.fromDDL(
        "strict_terms array<string>, soft_terms array<string>, soft_weight long"
    )
    df = urls.mapInArrow(match_terms, StructType([*urls.schema, *match_schema]))

    host, path = (
        regexp_extract(coalesce("url", lit("")), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    df = df.withColumns({"host": translate(host, _UPPER, _LOWER), "path": path})
    df = df.withColumn("fitting", _match_longest_rule(rules, col("host"), col("path")))
    verdict = coalesce(
        "fitting.verdict", when(vocabulary.blocks(), "block").otherwise("allow")
    )
    return df.select(
        "page_id",
        "host",
        "path",
        "fitting.rule",
        verdict.alias("verdict"),
        *_TERM_MATCH_TYPES,
    )


def _match_longest_rule(
    rules: Sequence[SiteRule], host: Column, path: Column
) -> Column:
    def match_rule(rule: SiteRule) -> Column:
        is_match = concat(lit("."), host).endswith(
            f".{rule.host.lower()}"
        ) & path.startswith(rule.path)
        return when(
            is_match,
            struct(
                lit(rule.host + rule.path).alias("rule"),
                lit(rule.verdict).alias("verdict"),
            ),
        )

    sorted_rules = sorted(
        rules,
        key=lambda rule: (-len(rule.host + rule.path), rule.verdict != "block", rule),
    )
    return coalesce(
        *map(match_rule, sorted_rules),
        lit(None).cast("struct<rule: string, verdict: string>"),
    )
