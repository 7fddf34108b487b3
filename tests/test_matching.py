import random
import unicodedata
from collections import Counter
from itertools import combinations

import pytest

from snapgraph.operators.names import group_similar_names
from snapgraph.operators.similarity import similar_divisions
from snapgraph.plans.insights.queries import organization_name_groups
from tests import brute_force
from tests.helpers import make_registry, read_table_rows, collect_tuples


def normalize_name(name):
    decomposed = unicodedata.normalize("NFD", name).lower()
    return "".join(char for char in decomposed if char.isalpha() or char.isdecimal())


def names_match(a, b):
    shorter, longer = sorted([a, b], key=len)
    if a == b or len(shorter) < 10:
        return a == b != ""
    if len(shorter) == len(longer):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def expected_groups(names):
    mention_counts = Counter(names)
    normalized = {name: normalize_name(name) for name in mention_counts}
    neighbors = {
        a: [b for b in normalized if names_match(normalized[a], normalized[b])]
        for a in normalized
    }
    groups = {
        name: brute_force.shortest_distances(neighbors, name) for name in normalized
    }
    return sorted(
        (
            name,
            mention_counts[name],
            min(group, key=lambda n: (-mention_counts[n], n)),
            len(group),
        )
        for name, group in groups.items()
    )


def test_name_groups_match_brute_force_on_sample_data(spark, sample_folder):
    rows = read_table_rows(sample_folder, "partnerships")
    names = [name for row in rows for name in brute_force.items(row["organizations"])]
    assert collect_tuples(
        organization_name_groups(spark, sample_folder)
    ) == expected_groups(names)


def test_name_groups_match_brute_force_on_edge_cases(spark, like_a_cluster):
    rng = random.Random(2)
    # Synthetic names: chains of single-character edits around the minimum fuzzy-match length,
    # and scripts that decompose under Unicode normalization.
    names = ["".join(rng.choices("ab", k=rng.randint(9, 12))) for _ in range(350)]
    names += [
        "!!",
        "??",
        "É-co",
        "eco",
        "e\N{COMBINING ACUTE ACCENT}CO",
        "ecö²",
        "İz",
        "iz",
    ]
    names += [
        "한국수자원",
        "한국수자웜",
        "\N{DESERET SMALL LETTER YEE}" * 10,
        "x" * 900,
        "x" * 901,
    ]
    names += ["\N{DESERET CAPITAL LETTER YEE}" * 11, "abcdefghij", "bacdefghij"]
    registry = make_registry(spark, *({"organizations": [name]} for name in names))
    assert collect_tuples(group_similar_names(registry)) == expected_groups(names)


@pytest.mark.parametrize("threshold", [0.3, 0.6])
def test_similar_divisions_finds_all_pairs_meeting_jaccard_threshold(
    spark, like_a_cluster, threshold
):
    rng = random.Random(4)
    partners = {
        f"unit {n:02}": {
            "hub",
            *map(str, rng.sample(range(18), rng.randint(2, 12))),
            f"x{n // 2}",
        }
        for n in range(60)
    }
    expected = [
        (a, b, len(left & right), len(left & right) / len(left | right))
        for (a, left), (b, right) in combinations(partners.items(), 2)
        if min(len(left), len(right)) >= 5
        and len(left & right) / len(left | right) >= threshold
    ]
    rows = (
        {"division": name, "organizations": list(names)}
        for name, names in partners.items()
    )
    assert threshold in {pair[-1] for pair in expected}
    assert (
        collect_tuples(similar_divisions(make_registry(spark, *rows), threshold))
        == expected
    )
