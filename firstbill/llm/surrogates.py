"""Pseudonymize personal data with keyed surrogates, consistently across a corpus.

The first pass collects the distinct entities as keyed digests. A candidate surrogate is generated for each, and
regenerated while it collides with a real value in the corpus or another entity's surrogate. The second pass rewrites
the texts. It recomputes first-attempt candidates, so only the few retried entities are joined back to their documents.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    arrow_udf,
    asc_nulls_first,
    coalesce,
    col,
    collect_set,
    inline,
    lit,
    row_number,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from firstbill.llm.entities import GIVEN_NAME, GIVEN_NAMES, EntityFinder, Mention
from firstbill.llm.surrogate_values import (
    SurrogateGenerator,
    apply_original_format,
    get_shape,
)
from firstbill.llm.tables import broadcast_if_small, row_key
from firstbill.operators.frames import union_all
from firstbill.sources.workspace import Materializer, scratch, ship_package, store

MAX_ATTEMPTS = 100

_ENTITY_KEY_COLUMNS = ["kind", "shape", "digest"]
_ENTITIES_SCHEMA = "array<struct<kind:string,shape:string,digest:binary>>"
_REWRITTEN_SCHEMA = (
    "struct<text:string,entities:array<struct<kind:string,start:long,end:long>>>"
)


def _iter_mentions(
    texts: pa.Array, finder: EntityFinder
) -> Iterator[tuple[int, str, list[Mention]]]:
    """Yield (row index, text, mentions) for each row with mentions. An Arrow regex prefilter skips most rows."""
    hint_masks = {
        hint: pc.match_substring_regex(texts, hint).fill_null(False)
        for hint in set(finder.hints)
    }
    hint_matrix = np.column_stack(
        [hint_masks[hint].to_numpy(zero_copy_only=False) for hint in finder.hints]
    )
    for row_index in np.flatnonzero(hint_matrix.any(axis=1)):
        text = texts[row_index].as_py()
        if mentions := finder.find(text, hint_matrix[row_index].tolist()):
            yield row_index, text, mentions


def _extract_entities(
    text: Column, finder: EntityFinder, generator: SurrogateGenerator
) -> Column:
    """Extract each text's distinct entities, except given names: permuting those within a group cannot collide."""
    arrow_type = to_arrow_type(DataType.fromDDL(_ENTITIES_SCHEMA))

    @arrow_udf(_ENTITIES_SCHEMA)
    def extract_batch(texts: pa.Array) -> pa.Array:
        rows = [None] * len(texts)
        for row_index, _, mentions in _iter_mentions(texts, finder):
            entities = {
                (kind, value) for _, _, kind, value in mentions if kind != GIVEN_NAME
            }
            rows[row_index] = [
                (kind, get_shape(kind, value), generator.digest(value))
                for kind, value in entities
            ]
        return pa.array(rows, arrow_type)

    return extract_batch(text)


def _resolve_collisions(
    entities: DataFrame, generator: SurrogateGenerator, materialize: Materializer
) -> DataFrame:
    """Return the entities whose first candidate collides, each with its first collision-free ``attempt``."""

    @arrow_udf("binary")
    def hash_candidates(
        kinds: pa.Array, shapes: pa.Array, digests: pa.Array, attempts: pa.Array
    ) -> pa.Array:
        values = map(
            generator.propose,
            *(column.to_pylist() for column in (kinds, shapes, digests, attempts)),
        )
        candidate_digests = [
            None if value in generator.given_names else generator.digest(value)
            for value in values
        ]
        # If the candidate is a given name, force a retry by using the entity's own digest, which is always reserved.
        return pc.coalesce(pa.array(candidate_digests, pa.binary()), digests)

    # Reserved values have null entity keys, so they sort first and outrank any entity with the same candidate.
    candidate_window = Window.partitionBy("proposal").orderBy(
        *map(asc_nulls_first, _ENTITY_KEY_COLUMNS)
    )
    pending = entities
    reserved = entities.select(col("digest").alias("proposal"))
    resolved = []
    for attempt in range(MAX_ATTEMPTS):
        candidates = pending.withColumn(
            "proposal", hash_candidates(*_ENTITY_KEY_COLUMNS, lit(attempt))
        )
        combined = candidates.unionByName(reserved, allowMissingColumns=True)
        ranked = materialize(
            combined.withColumn(
                "wins", row_number().over(candidate_window) == 1
            ).dropna(subset="kind")
        )
        resolved.append(
            ranked.where("wins").select(
                *_ENTITY_KEY_COLUMNS, lit(attempt).alias("attempt")
            )
        )
        reserved = reserved.unionByName(ranked.where("wins").select("proposal"))
        pending = ranked.where("NOT wins").select(*_ENTITY_KEY_COLUMNS)
        if pending.isEmpty():
            return union_all(resolved).where("attempt > 0")
    raise RuntimeError(
        f"no free surrogate is left in the format of a {pending.first().kind}"
    )


def _rewrite_text(
    text: Column, retries: Column, finder: EntityFinder, generator: SurrogateGenerator
) -> Column:
    """Replace mentions with surrogates. Texts without entities return null to avoid serializing them back to the JVM."""
    arrow_type = to_arrow_type(DataType.fromDDL(_REWRITTEN_SCHEMA))

    def get_surrogate(mention: Mention, original: str, attempts: dict) -> str:
        if mention.kind == GIVEN_NAME:
            name = generator.given_names[mention.value].upper()
            return name if original.isupper() else name.title()
        digest = generator.digest(mention.value)
        shape = get_shape(mention.kind, mention.value)
        return apply_original_format(
            generator.propose(
                mention.kind, shape, digest, attempts.get((mention.kind, digest), 0)
            ),
            original,
        )

    def replace_mentions(
        text: str, mentions: list[Mention], retried_entities: list[dict]
    ) -> dict:
        attempts = {
            (entity["kind"], entity["digest"]): entity["attempt"]
            for entity in retried_entities
        }
        parts, spans, cursor, shift = [], [], 0, 0
        for mention in mentions:
            surrogate = get_surrogate(
                mention, text[mention.start : mention.end], attempts
            )
            parts += [text[cursor : mention.start], surrogate]
            spans.append(
                (
                    mention.kind,
                    mention.start + shift,
                    mention.start + shift + len(surrogate),
                )
            )
            cursor = mention.end
            shift = shift + len(surrogate) - (mention.end - mention.start)
        return {"text": "".join([*parts, text[cursor:]]), "entities": spans}

    @arrow_udf(_REWRITTEN_SCHEMA)
    def rewrite_batch(texts: pa.Array, retried_entities: pa.Array) -> pa.Array:
        rows = [None] * len(texts)
        for row_index, text, mentions in _iter_mentions(texts, finder):
            rows[row_index] = replace_mentions(
                text, mentions, retried_entities[row_index].as_py() or []
            )
        return pa.array(rows, arrow_type)

    return rewrite_batch.asNondeterministic()(text, retries)


def replace_personal_data(
    docs: DataFrame, key: str | bytes, given_names: Sequence[str] = GIVEN_NAMES
) -> DataFrame:
    """Pseudonymize ``text`` and add ``entities``: the ``kind``, ``start`` and ``end`` of each surrogate in the output.

    Surrogates preserve the entity's kind, script, casing and punctuation, and have valid check digits. Given names
    stay within their group in ``given_names``, and family names keep gendered suffixes. All mentions of an entity map
    to the same surrogate regardless of spelling, and no two entities share one. Except for given names, no surrogate
    matches a real value in the corpus. The result is deterministic for a given ``key`` and corpus.

    Null texts, empty texts and texts without entities are unchanged; long texts are not truncated. Each input row
    produces one output row regardless of its id, and duplicate rows produce identical output. Other columns pass
    through, but an existing ``entities`` column is overwritten. Empty input returns no rows.
    """
    if not key:
        raise ValueError("surrogates need a key")
    ship_package(docs.sparkSession)
    finder = EntityFinder(given_names)
    generator = SurrogateGenerator(
        key.encode() if isinstance(key, str) else key, finder.groups
    )
    keyed_docs = docs.select(row_key().alias("row"), struct("*").alias("columns"))
    text = col("columns.text").cast("string")
    with scratch(docs.sparkSession) as materialize:
        mentions = materialize(
            keyed_docs.select("row", inline(_extract_entities(text, finder, generator)))
        )
        retried_entities = materialize(
            _resolve_collisions(
                materialize(mentions.select(*_ENTITY_KEY_COLUMNS).distinct()),
                generator,
                materialize,
            )
        )
        grouped_by_row = mentions.join(
            broadcast_if_small(retried_entities), _ENTITY_KEY_COLUMNS
        ).groupBy("row")
        retries = store(
            grouped_by_row.agg(
                collect_set(struct("kind", "digest", "attempt")).alias("retries")
            )
        )

    rewritten_col = _rewrite_text(text, col("retries"), finder, generator)
    rewritten_docs = keyed_docs.join(
        broadcast_if_small(retries), "row", "left"
    ).withColumn("new", rewritten_col)
    columns = col("columns").withField("text", coalesce("new.text", text))
    return rewritten_docs.select(
        columns.withField("entities", coalesce("new.entities", array())).alias("all")
    ).select("all.*")
