"""Document fingerprints from spot signatures.

A spot is a common word (the, der, que, ...) followed by a chain of content words. Running text
is full of spots while menus, tables and lists have few, so the set of a text's chains marks
its prose. Two fingerprints are as alike as their sets: shared chains over all chains.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placetrail.llm.similarity import link_sets

# Very common words that anchor a chain: English, German, French, Spanish.
ANCHORS = (
    "a", "an", "and", "are", "as", "at", "be", "by", "for", "from", "in", "is", "it", "of", "on", "that", "the", "this", "to", "was", "with",
    "das", "den", "der", "des", "die", "ein", "eine", "ist", "mit", "nicht", "sich", "und", "von", "zu",
    "au", "dans", "de", "du", "est", "et", "la", "le", "les", "par", "pas", "pour", "que", "qui", "sur", "un", "une",
    "con", "del", "el", "en", "las", "los", "no", "para", "por", "se", "su", "y",
)
CHAIN = 3


def spot_signatures(text: Column, anchors: tuple[str, ...] = ANCHORS, chain: int = CHAIN) -> Column:
    """The sorted set of a text's chains as 32-bit hashes.

    Words are runs of letters and digits in lower case. A run of anchors starts one chain: the
    next ``chain`` content words. A text too short or without any chain is one signature, its
    whole hash; a null or empty text has none.
    """
    body = F.coalesce(text.cast("string"), F.lit(""))
    words = F.split(F.lower(body), r"[^\p{L}\p{N}]+")

    # Anchors become null; the lowest bit of a content word's hash says that an anchor precedes it.
    def content(all_words: Column) -> Column:
        marked = F.transform(all_words, lambda w, i: F.when(
            ~w.isin(*anchors) & (w != ""),
            F.xxhash64(w).bitwiseAND(F.lit(-2)).bitwiseOR(
                F.coalesce(F.get(all_words, i - 1).isin(*anchors), F.lit(False)).cast("bigint"))))
        return F.array_compact(marked)

    def chains(found: Column) -> Column:
        hashed = F.transform(found, lambda w, i: F.when(
            (w.bitwiseAND(F.lit(1)) == 1) & (i + chain <= F.size(found)),
            F.hash(*[F.get(found, i + k).bitwiseAND(F.lit(-2)) for k in range(chain)])))
        return F.array_sort(F.array_distinct(F.array_compact(hashed)))

    spots = _bind(_bind(words, content), chains)
    whole = F.when(body == "", F.array().cast("array<int>")).otherwise(F.array(F.hash(body)))
    return _bind(spots, lambda s: F.when(F.size(s) > 0, s).otherwise(whole))


def _bind(value: Column, use) -> Column:
    """Compute a value once per row and use it in an expression that names it often."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def fingerprint(signatures: Column) -> Column:
    """The signatures as text: eight hexadecimal digits each, in order."""
    return F.array_join(F.transform(signatures, lambda s: F.lpad(F.lower(F.hex(s.cast("bigint").bitwiseAND(F.lit(0xFFFFFFFF)))), 8, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """Jaccard similarity of two sets of signatures; two empty ones are alike."""
    shared = F.size(F.array_intersect(a, b))
    total = F.size(a) + F.size(b)
    return F.when(total == 0, 1.0).otherwise(_bind(shared, lambda n: n / (total - n)))


def similar_documents(docs: DataFrame, least_percent: int = 80) -> DataFrame:
    """Documents whose fingerprints are alike: ``doc_id``, ``n_signatures`` and ``class_id``, the
    smallest id linked to the document by a chain of likenesses of at least ``least_percent``.

    Sets are compared only with those of a length that can reach the likeness. Empty texts are
    linked with nothing.
    """
    def sets(some: DataFrame) -> DataFrame:
        spots = F.transform(spot_signatures(F.col("text")), lambda s: F.xxhash64(s))
        return some.select("doc_id", F.array_sort(spots).alias("items"))

    return link_sets(docs, sets, least_percent).withColumnsRenamed({"n_items": "n_signatures", "component_id": "class_id"})
