import itertools
import random

import pytest
from mailquarry.queries.index import vocabulary
from mailquarry.queries.spelling import spelling_variant_groups
from tests import brute_force
from tests.support import make_df, rows


def random_words(seed, alphabet, lengths, n):
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.choice(lengths))) for _ in range(n)]


TERMS = {word: len(word) % 3 + 1 for word in random_words(1, "abcd", range(3, 8), 250)}
PROBES = list(enumerate(random_words(2, "abcdAé\U0001f600", range(10), 120) + [None]))


@pytest.fixture
def tables(spark):
    return (
        make_df(spark, "probe_id LONG, probe STRING", PROBES),
        make_df(spark, "term STRING, df LONG", list(TERMS.items())),
    )


def add_typos(word: str, num_edits: int, rng: random.Random) -> str:
    for _ in range(num_edits):
        pos = rng.randint(0, len(word))
        word = word[:pos] + rng.choice(["", "a", "é"]) + word[pos + rng.randint(0, 1) :]
    return word


def expected_groups(doc_freqs: dict[str, int]) -> list[tuple]:
    pairs = itertools.combinations(doc_freqs, 2)
    edges = [pair for pair in pairs if brute_force.edit_distance(*pair) == 1]
    return sorted(
        (term, min(group, key=lambda member: (-doc_freqs[member], member)), len(group))
        for group in brute_force.connected_components(doc_freqs, edges)
        for term in group
    )


def test_spelling_variant_groups_match_brute_force(spark, awkward_archive):
    doc_freqs = {
        row.term: row.df for row in vocabulary(spark, awkward_archive).collect()
    }
    groups = rows(spelling_variant_groups(spark, awkward_archive))
    assert groups == expected_groups(doc_freqs)
    assert ("dart", "bore", 7) in groups
