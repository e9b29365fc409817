"""Per-host page template inference (Arasu and Garcia-Molina, "Extracting Structured Data from Web Pages", 2003).

Tokens that occur equally often in every page of a host form an equivalence class. A frequent class is valid if its
tokens always appear in the same order and its occurrences nest with those of other classes. The valid classes make
up the template, and the gaps between consecutive tokens of a class are its slots.

A token's occurrence vector is never materialized: its hash is aggregated page by page. Every step is therefore a
partial aggregation or a join, so even a skewed host with a third of all pages is distributed across tasks.
"""

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyline.execution import materialize
from tallyline.llm.columns import (
    MAX_BROADCAST_ENTRIES,
    SLICE_ROWS,
    LookupTable,
    map_slices,
    to_valid_utf8,
)
from tallyline.llm.html_pages import is_text_key, read_page
from tallyline.llm.url_filter import url_host

_OBSERVATION_SCHEMA = "host long, token long, class long, place long, parent long, broken boolean, repeats boolean, prose long"


@dataclass(frozen=True)
class SupportThresholds:
    """Minimum support for a template class: ``min_pages`` distinct pages and ``min_share`` of its host's pages.

    ``min_share`` also bounds template size to 1 / ``min_share`` times the token count of an average page.
    """

    min_pages: int = 5
    min_share: float = 0.05


def host_key() -> Column:
    """Return a hash of the host in ``url``, or null if it has no host."""
    return F.when(url_host("url") != "", F.xxhash64(url_host("url")))


def infer_templates(
    pages: DataFrame,
    support: SupportThresholds = SupportThresholds(),
    max_broadcast: int = MAX_BROADCAST_ENTRIES,
) -> DataFrame:
    """Infer each host's template from ``url`` and ``html``, one row per token. Pages are deduplicated per host.

    The output columns are the ``host``, ``token`` and ``class`` hashes; ``place``, the token's position in its class;
    ``parent``, the token whose slot contains the class; ``repeats``, whether the class repeats within a page, as list
    items do; and ``prose``, the mean number of non-link characters in the slot after the token. Text inside a
    repeating class is attributed to the enclosing slot.
    """
    sequences = _token_sequences(pages)
    classes = _frequent_classes(sequences, support).groupBy("host")
    classes = classes.agg(
        F.map_from_entries(F.collect_list(F.struct("token", "class"))).alias("classes")
    )
    sequences, lookup_col = LookupTable(
        classes, max_broadcast, F.size("classes")
    ).attach(sequences, F.col("host"))
    row_type = pa.struct(to_arrow_schema(StructType.fromDDL(_OBSERVATION_SCHEMA)))

    def extract_observations(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), SLICE_ROWS):
                rows = [
                    (page["host"], *observation)
                    for page in batch.slice(start, SLICE_ROWS).to_pylist()
                    for observation in observe_classes(
                        page["tokens"], page["prose"], dict(page[lookup_col])
                    )
                ]
                yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))

    observations = (
        sequences.where(F.col(lookup_col).isNotNull())
        .drop("page")
        .mapInArrow(extract_observations, _OBSERVATION_SCHEMA)
    )
    tokens = observations.groupBy("host", "class", "token").agg(
        F.min("place").alias("place"),
        F.min("parent").alias("parent"),
        F.max("repeats").alias("repeats"),
        F.avg("prose").alias("prose"),
        (F.max("broken") | (F.min("place") < F.max("place"))).alias("broken"),
    )
    tokens = materialize(tokens, "classes")
    return tokens.join(
        tokens.where("broken").select("host", "class"), ["host", "class"], "left_anti"
    ).drop("broken")


def observe_classes(
    tokens: Sequence[int], prose_chars: Sequence[int], class_by_token: Mapping[int, int]
) -> Iterator[tuple]:
    """Yield (token, class, place, parent, broken, repeats, prose) for each distinct class token in one page.

    If two classes overlap without nesting, the one that starts later is marked invalid (``broken``).
    """
    occurrences = Counter(token for token in tokens if token in class_by_token)
    tokens_by_class: dict[int, list[int]] = {}
    positions = {}
    for token in occurrences:
        positions[token] = len(tokens_by_class.setdefault(class_by_token[token], []))
        tokens_by_class[class_by_token[token]].append(token)

    open_slots: list[int] = []
    parents = {}
    invalid_classes = set()
    chars_by_slot = Counter()
    for token, n_chars in zip(tokens, prose_chars, strict=True):
        if token not in class_by_token:
            if n_chars:
                chars_by_slot[
                    next(
                        (
                            slot
                            for slot in reversed(open_slots)
                            if occurrences[slot] == 1
                        ),
                        None,
                    )
                ] += n_chars
            continue
        class_id = class_by_token[token]
        if not positions[token]:
            parents.setdefault(class_id, open_slots[-1] if open_slots else None)
        elif (
            previous := tokens_by_class[class_id][positions[token] - 1]
        ) in open_slots:
            while (slot := open_slots.pop()) != previous:
                invalid_classes.add(class_by_token[slot])
        else:
            invalid_classes.add(class_id)
            continue
        if token != tokens_by_class[class_id][-1]:
            open_slots.append(token)

    for token, count in occurrences.items():
        class_id = class_by_token[token]
        yield token, class_id, positions[token], parents[
            class_id
        ], class_id in invalid_classes, count > 1, chars_by_slot[token]


def _token_sequences(pages: DataFrame) -> DataFrame:
    """Return each host's distinct pages as arrays of token keys, which are much smaller than the HTML."""

    def tokenize(documents: pa.Array) -> dict:
        parsed = list(map(read_page, documents.to_pylist()))
        return {
            "tokens": [[token.key for token in page.tokens] for page in parsed],
            "prose": [
                [
                    0 if boilerplate else t.prose
                    for t, boilerplate in zip(p.tokens, p.furniture, strict=True)
                ]
                for p in parsed
            ],
        }

    pages_with_host = pages.select(host_key().alias("host"), "html").where(
        "host IS NOT NULL"
    )
    sequence = map_slices(
        tokenize, "tokens array<long>, prose array<int>", to_valid_utf8("html")
    )
    sequences = pages_with_host.select("host", sequence.alias("sequence")).select(
        "host", "sequence.*"
    )
    return materialize(
        sequences.withColumn("page", F.xxhash64("tokens")).dropDuplicates(
            ["host", "page"]
        ),
        "tokens",
    )


def _frequent_classes(sequences: DataFrame, support: SupportThresholds) -> DataFrame:
    """Return ``host``, ``token`` and ``class`` for frequent classes, excluding text-only ones (duplicated articles)."""
    page_tokens = sequences.select(
        "host", "page", F.explode("tokens").alias("token")
    ).groupBy("host", "page", "token")
    vectors = page_tokens.count().groupBy("host", "token")
    vectors = vectors.agg(
        F.bit_xor(F.xxhash64("page", "count")).alias("class"),
        F.count("*").alias("pages"),
    )
    page_counts = sequences.groupBy("host").agg(F.count("*").alias("host_pages"))
    frequent = vectors.where(F.col("pages") >= support.min_pages).join(
        materialize(page_counts, "hosts"), "host"
    )
    frequent = frequent.where(F.col("pages") >= support.min_share * F.col("host_pages"))
    classes = frequent.groupBy("host", "class").agg(
        F.collect_list("token").alias("tokens")
    )
    classes_with_markup = classes.where(
        ~F.forall("tokens", lambda token: is_text_key(token))
    )
    return classes_with_markup.select(
        "host", F.explode("tokens").alias("token"), "class"
    )
