import random
from itertools import combinations

from placetrail.llm.shingles import keep_one_of_each, near_duplicates
from placetrail.llm.spots import similar_documents


def sets_of(text):
    words = "".join(c.lower() if c.isascii() else c for c in text).split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(pairs):
    sets = {i: sets_of(t or "") for i, t in pairs}
    first = {i: i for i in sets}
    for a, b in combinations(sorted(sets), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((first[a], first[b]))
            first = {i: low if c == high else c for i, c in first.items()}
    return {i: (len(sets[i]), first[i]) for i in sets}


def test_classes_equal_brute_force(documents):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    passage = rng.choices(words, k=30)
    pairs = [(0, None), (1, ""), (2, "A b"), (3, "a B")]
    for family in range(12):
        base = rng.choices(words, k=rng.randint(20, 90)) + passage
        for _ in range(rng.randint(1, 9)):
            text = list(base)
            for _ in range(rng.randint(0, 3)):
                text[rng.randrange(len(text))] = rng.choice(words)
            pairs.append((len(pairs), " ".join(text)))
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(documents(pairs)).collect()}
    assert got == brute_force(pairs)


def test_link_needs_exactly_the_limit(documents):
    words = [str(i) for i in range(13)]  # nine shingles; one word more at either end gives ten
    longer = near_duplicates(documents([(1, " ".join(words)), (2, " ".join(["a", "b", *words]))])).collect()
    assert {r.component_id for r in longer} == {1}  # 9 of 11 shared
    apart = near_duplicates(documents([(1, " ".join(words)), (2, " ".join(["a", "b", "c", *words]))])).collect()
    assert {r.component_id for r in apart} == {1, 2}  # 9 of 12 shared


def test_odd_rows_and_no_rows(odd, documents):
    got = near_duplicates(odd).collect()
    assert len(got) == 8
    assert {r.n_shingles for r in got if r.doc_id in (1, 2, 3)} == {0}
    assert near_duplicates(documents([])).count() == 0
    kept = keep_one_of_each(documents([(1, "a b c d e f"), (2, "A b c d e f"), (3, None), (4, "")]))
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3, 4]


def test_rows_with_null_and_equal_ids_are_told_apart(documents):
    pairs = [(None, "no id but words of its own"), (7, "a b c d e f"), (7, "A b c d e f"), (7, "g h i j k l"), (None, "m n o p q r"), (9, "m n o p q r")]
    kept = keep_one_of_each(documents(pairs)).collect()
    assert sorted((r.doc_id or 0, r.text.lower()) for r in kept) == [
        (0, "no id but words of its own"), (7, "a b c d e f"), (7, "g h i j k l"), (9, "m n o p q r")]


def test_spots_link_edited_prose(documents):
    rng = random.Random(2)
    words = [f"word{i}" for i in range(300)]
    prose = " ".join(w for _ in range(80) for w in ("the", *rng.choices(words, k=4)))
    other = " ".join(w for _ in range(80) for w in ("the", *rng.choices(words, k=4)))
    got = similar_documents(documents([(1, prose), (2, prose + " menu login share"), (3, other), (4, None)]))
    assert {r.doc_id: r.class_id for r in got.collect()} == {1: 1, 2: 1, 3: 3, 4: 4}
