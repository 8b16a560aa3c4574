import random
from itertools import combinations

import pytest
import xxhash

from cdmspark.llm.simhash_dedup import close_links, simhash, simhash_duplicates

from .helpers import ODD_TEXTS, components, documents, random_texts


def plain(text):
    words = [w.decode() for w in (text or "").encode().lower().split()]
    if not words:
        return 0
    grams = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_groups_equal_plain_search(spark):
    r = random.Random(5)
    texts = [*ODD_TEXTS, *random_texts(60, words=300, vocabulary=400)]
    for text in texts[-40:]:  # near copies: one word changed
        words = text.split() or ["x"]
        words[r.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
    prints = {i: plain(t) for i, t in enumerate(texts)}
    assert all(simhash(t or "") == prints[i] for i, t in enumerate(texts))
    links = [(a, b) for a, b in combinations(prints, 2) if (prints[a] ^ prints[b]).bit_count() <= 2]
    want = components(prints, links)
    assert len(set(want.values())) < len(texts) - 10
    got = {x.doc_id: (x.fingerprint, x.component_id)
           for x in simhash_duplicates(documents(spark, texts)).collect()}
    assert got == {i: (f"{prints[i]:016x}", want[i]) for i in prints}


@pytest.mark.parametrize("distance", [1, 2, 3])
@pytest.mark.parametrize("crowd", [1, 1000])
def test_links_connect_what_is_close(spark, distance, crowd):
    r = random.Random(7)
    centres = [r.getrandbits(63) for _ in range(5)]
    bits = {c ^ sum(1 << b for b in r.sample(range(63), r.randrange(7))) for c in centres for _ in range(12)}
    links = [(a, b) for a, b in combinations(bits, 2) if (a ^ b).bit_count() <= distance]
    nodes = spark.createDataFrame([(b,) for b in bits], "bits long")
    found = [(x.a, x.b) for x in close_links(nodes, distance, 5, crowd).collect()]
    assert all((a ^ b).bit_count() <= distance for a, b in found)
    assert components(bits, found) == components(bits, links)


def test_empty_table_and_missing_ids(spark):
    assert simhash_duplicates(documents(spark, [])).isEmpty()
    rows = [(None, "a b c"), (4, "A b c"), (4, "A b c"), (None, "d")]
    found = simhash_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(repr(x.component_id) for x in found) == ["4", "4", "4", "None"]
