"""Detect licence texts and notices in documents by template matching, without a shuffle."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from galeworks.llm.batches import NON_PUNCTUATION_MASK, Words, map_texts
from galeworks.llm.corpus import text_column
from galeworks.llm.license_templates import MENTIONS, TEMPLATES
from galeworks.llm.token_automaton import ANY_WORD, Automaton
from galeworks.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

MATCHES_SCHEMA = """
    n_words bigint,
    matches array<struct<
        label: string, start: bigint, end: bigint, exact_words: bigint, is_mention: boolean
    >>"""


def find_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    mentions: Sequence[tuple[str, str]] = MENTIONS,
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and all ``(label, markup)`` template ``matches`` for each row.

    A template matches only if every mandatory word appears in order, separated only by what its
    optional and replaceable regions allow. Matching ignores ASCII case and punctuation. Each match
    has a ``label``, zero-based ``start`` and exclusive ``end`` word offsets, the number of
    ``exact_words``, and an ``is_mention`` flag set if it came from ``mentions``. Matches are
    ordered by position, and matches of different templates may overlap.

    Null and empty texts have no words and no matches. Long texts are not truncated.
    """
    labels = [label for label, _ in (*mentions, *templates)]
    automaton = Automaton([markup for _, markup in (*mentions, *templates)])
    vocabulary = pa.array(list(automaton.words), pa.large_binary())

    def scan_batch(batch: pa.RecordBatch) -> dict:
        words = Words.split(pc.ascii_lower(batch["text"]), NON_PUNCTUATION_MASK)
        token_ids = (
            pc.index_in(words.lexicon, vocabulary)
            .fill_null(ANY_WORD)
            .to_numpy()[words.codes]
        )
        matches = [
            [
                (
                    labels[template_id],
                    start,
                    end,
                    exact_words,
                    template_id < len(mentions),
                )
                for start, end, template_id, exact_words in automaton.matches(
                    doc_tokens
                )
            ]
            for doc_tokens in np.split(token_ids, words.bounds[1:-1])
        ]
        return {"n_words": words.sizes, "matches": matches}

    return map_texts(
        docs.select("doc_id", text_column()), scan_batch, MATCHES_SCHEMA, ["doc_id"]
    )
