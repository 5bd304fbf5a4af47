"""Test fuzzy name matching against a brute-force pairwise comparison. All names are synthetic."""

import random
import re
import unicodedata

import pytest

from pitchside.functions.text import normalize_name
from pitchside.operators.nearest import find_nearest_texts
from pitchside.plans import quality
from tests import handmade
from tests.compare import assert_same_rows, collect_rows


def edits(source, target):
    costs = range(len(target) + 1)
    for i, source_char in enumerate(source, 1):
        prev_costs, costs = costs, [i]
        for j, target_char in enumerate(target):
            costs.append(
                min(
                    prev_costs[j] + (source_char != target_char),
                    prev_costs[j + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return costs[-1]


@pytest.mark.parametrize("block_texts", [7, 1000])
def test_distance_ties_and_label_match_brute_force(spark, block_texts):
    rng = random.Random(1)

    def make_text():
        return "".join(rng.choices("abcé𝔘", k=rng.randrange(9)))

    candidates = [
        (rng.choice([1, 1, 1, 1, 2, 3, None]), make_text(), rng.choice("XYZ"))
        for _ in range(200)
    ]
    candidates += [*candidates[:50], (4, "lonely", "L"), (1, None, "N")]
    queries = [(rng.choice([1, 1, 2, 4, 5, None]), make_text()) for _ in range(150)] + [
        (1, None)
    ]
    expected = []
    for group, query_text in {query for query in queries if None not in query}:
        if matches := sorted(
            (edits(query_text, text), label)
            for key, text, label in set(candidates[:-1])
            if key == group
        ):
            expected.append(
                (
                    group,
                    query_text,
                    matches[0][0],
                    sum(m[0] == matches[0][0] for m in matches),
                    matches[0][1],
                )
            )
    nearest_df = find_nearest_texts(
        spark.createDataFrame(queries, "g int, text string"),
        spark.createDataFrame(candidates, "g int, text string, label string"),
        ["g"],
        block_texts,
    )
    assert {0, 1, 2, 3, 6} <= {row[2] for row in expected}
    assert_same_rows(nearest_df, expected)


def test_name_normalization_follows_unicode_rules(spark):
    names = [
        "São  PAULO",
        "Ødegård\xa0\tFK",
        "İzmir",
        "Ȩ́d",
        "ǅ ﬁ ß",
        "서울",
        "ΟΦΗ Ά",
        "x ́ y",
        "́",
        "",
    ]

    def reference_normalize(name):
        unaccented = "".join(
            char
            for char in unicodedata.normalize("NFD", name)
            if unicodedata.category(char) != "Mn"
        )
        return re.sub(r"\s+", " ", unaccented.lower())

    result = spark.createDataFrame(
        [(name,) for name in [*names, None]], "name string"
    ).select(normalize_name("name"))
    assert [name for (name,) in collect_rows(result)] == [
        *map(reference_normalize, names),
        None,
    ]


def test_suggestions_are_scoped_to_league_and_season(spark, tmp_path):
    def make_doc(season, *teams):
        common_fields = {
            "saved_at": handmade.at(0),
            "country_name": " Aland",
            "league_name": "North",
        }
        return {
            "doc_id": season,
            "season": season,
            **common_fields,
            "teams": list(teams),
        }

    listed_names = [
        "Évora FC",
        "Evora  FC ",
        "Evora  FC",
        "Faro",
        "empty string",
        " ",
        None,
    ]
    detail_teams = [
        {"team_name": name} for name in ("EVORA FC", "Faro ", "empty strinx")
    ]
    data_dir = handmade.write_tables(
        tmp_path,
        team_docs=[make_doc(2022, *[{"team_name": name} for name in listed_names])],
        detail_docs=[
            make_doc(2022, *detail_teams),
            make_doc(2023, {"team_name": "Faro", "players": [{}, None]}),
        ],
    )
    assert_same_rows(
        quality.match_team_names(spark, data_dir).drop("country_name", "league_name"),
        [
            (2022, "EVORA FC", 0, "Evora  FC", 0, 2),
            (2022, "empty strinx", 0, "Evora  FC", 10, 2),
            (2023, "Faro", 2, None, None, 0),
        ],
    )
