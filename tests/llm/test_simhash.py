import random

import xxhash

from placetrail.llm.simhash import simhash_duplicates


def plain_fingerprint(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_classes(pairs):
    prints = [plain_fingerprint(t) for _, t in pairs]
    first = [i for i, _ in pairs]
    changed = True
    while changed:
        changed = False
        for a in range(len(pairs)):
            for b in range(len(pairs)):
                if (prints[a] ^ prints[b]).bit_count() <= 2 and first[b] < first[a]:
                    first[a], changed = first[b], True
    return {i: (f"{p:016x}", c) for (i, _), p, c in zip(pairs, prints, first)}


def edited_families():
    """Families of long texts with single words changed, whose fingerprints lie few bits apart."""
    rng = random.Random(3)
    words = [f"w{i}" for i in range(500)] + ["É", "Ä", "X"]
    pairs = [(0, None), (1, ""), (2, "A b"), (3, "a B"), (4, "a\x0bb\x0cc d"), (5, "a b c D")]
    for _ in range(8):
        base = rng.choices(words, k=rng.randint(150, 400))
        for _ in range(rng.randint(1, 9)):
            text = list(base)
            for _ in range(rng.randint(0, 3)):
                text[rng.randrange(len(text))] = rng.choice(words)
            pairs.append((len(pairs), " ".join(text)))
    return pairs


def test_classes_equal_brute_force(documents):
    pairs = edited_families()
    want = plain_classes(pairs)
    assert any(p != want[c][0] for p, c in want.values())  # some links are between different fingerprints
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in simhash_duplicates(documents(pairs)).collect()} == want


def test_odd_rows_and_no_rows(odd, documents):
    got = simhash_duplicates(odd).collect()
    assert len(got) == 8
    assert {(r.fingerprint, r.component_id) for r in got if r.doc_id in (1, 2, 3)} == {("0" * 16, 1)}
    assert simhash_duplicates(documents([])).count() == 0
