"""Test ordered alias resolution and renaming."""

import random
from collections import defaultdict

import pytest

from rollcall.operators.aliases import rename, resolve_aliases
from rollcall.plans.preparation import APPLY_ALIASES_SQL, apply_aliases
from rollcall.sinks.releases import get_latest_release
from rollcall.sources.tables import read_tables
from rollcall.storage import materialize
from tests.support.brute_force import follow
from tests.support.compare import assert_matches_sql, sort_rows, collect_sorted_rows
from tests.support.events import recorded
from tests.support.tables import create_dataframe


@pytest.mark.parametrize(
    "short_list", [0, 500], ids=["as long lists", "as short lists"]
)
def test_aliases_are_applied_in_order(spark, short_list):
    alias_specs = ["ab bc", "bc ab", "ab ba", "aa ab ac"]
    aliases = [
        (league_id, *pair)
        for league_id, spec in enumerate(alias_specs)
        for pair in spec.split()
    ]
    aliases_df = create_dataframe(
        spark, "name_aliases", [(n, *alias) for n, alias in enumerate(aliases)]
    )
    assert collect_sorted_rows(resolve_aliases(aliases_df, short_list)) == [
        (0, "a", "c", 2),
        (0, "b", "c", 1),
        (1, "a", "b", 1),
        (1, "b", "c", 1),
        (2, "a", "a", 2),
        (2, "b", "a", 1),
        (3, "a", "b", 2),
    ]


@pytest.mark.parametrize("short_list", [0, 30, 500])
def test_random_aliases_and_long_chain_match_reference(spark, short_list):
    rng = random.Random(1)
    aliases = [
        (rng.choice([1, 1, 1, 2, 3, 4]), *rng.choices("abcdefg", k=2))
        for _ in range(150)
    ]
    aliases += [(5, f"name {n}", f"name {n + 1}") for n in range(300)]
    alias_ids = sorted(rng.sample(range(-(10**7), 10**7), len(aliases)))
    rows = [(alias_id, *alias) for alias_id, alias in zip(alias_ids, aliases)]
    rng.shuffle(rows)
    aliases_by_league = defaultdict(list)
    for league_id, old, new in aliases:
        aliases_by_league[league_id].append((old, new))
    expected = {
        (league_id, old, *follow(old, aliases_by_league[league_id]))
        for league_id, old, _ in aliases
    }

    resolved_df = resolve_aliases(
        create_dataframe(spark, "name_aliases", rows), short_list
    )

    assert collect_sorted_rows(resolved_df) == sort_rows(expected)


@pytest.mark.parametrize(
    "short_list", [0, 3, 500], ids=["by joins", "both ways", "by a map"]
)
def test_rename_shuffles_once_for_short_alias_lists(
    spark, stored, tmp_path, configure, short_list
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    ledger_df, aliases_df = read_tables(spark, stored, "game_ledger", "name_aliases")
    input_df = ledger_df.drop("loaded_at").withColumn("source_player", ledger_df.player)
    lookup_df = materialize(resolve_aliases(aliases_df))
    with recorded(spark, tmp_path) as metrics:
        assert_matches_sql(
            rename(input_df, lookup_df, short_list=short_list),
            stored,
            APPLY_ALIASES_SQL,
        )
    assert (round(metrics.shuffled_rows / ledger_df.count(), 1) == 1) == (
        short_list == 500
    )


def test_apply_aliases_writes_key_collisions(spark, tables, output):
    apply_aliases(spark, tables, output)
    assert_matches_sql(
        get_latest_release(spark, output).read("collisions"),
        tables,
        f"""SELECT league_id, game_date, player, count(*) AS n FROM ({APPLY_ALIASES_SQL})
            GROUP BY ALL HAVING n > 1""",
    )
