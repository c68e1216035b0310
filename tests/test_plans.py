"""Plan checks: no Cartesian products, Python only in page extraction, and
column pruning down to the Parquet scan."""

import pytest

from rosterlake.plans import cleaning, extraction, maintenance, reports

NO_PYTHON = [
    reports.position_cohort, reports.team_rate, reports.state_rate, reports.overall_rate,
    reports.conference_rate, reports.conference_year_rate, reports.yearly_rate, reports.extreme_states,
    reports.complete_with_lookup, reports.rank_conferences, reports.top_states, reports.trend_with_benchmark,
    reports.unlabeled_worklist,
    cleaning.normalize_stat_headers, cleaning.expand_stat_names, cleaning.coerce_numeric,
    cleaning.drop_empty_columns, cleaning.drop_empty_rows, cleaning.split_labels, cleaning.pivot_stats,
    cleaning.build_image_manifest, cleaning.split_fact_tables, cleaning.distinct_dimension,
    cleaning.distinct_rows, cleaning.dedup_keep_first, cleaning.repeated_keys, cleaning.score_duplicate_pairs,
    cleaning.fuzzy_dedup, cleaning.approx_distinct_players_by_team, cleaning.dataset_counts,
    cleaning.weight_quantiles_by_position,
    maintenance.resolve_keys, maintenance.resolve_player_keys, maintenance.existing_keys, maintenance.new_rows,
    maintenance.rekey_cascade, maintenance.check_constraints,
    extraction.stat_coverage_by_season,
]

PAGE_JOBS = [extraction.extract_seasons, extraction.extract_rosters, extraction.extract_stat_cells,
             extraction.extract_image_urls]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", NO_PYTHON, ids=[j.__name__ for j in NO_PYTHON])
def test_plan_has_no_cartesian_product_or_python(spark, data_dir, job):
    text = plan_text(job(spark, data_dir))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "PythonUDF", "MapInPandas", "ArrowEvalPython",
                "BatchEvalPython"):
        assert bad not in text, bad


def test_cohort_scan_reads_only_needed_columns(spark, data_dir):
    text = plan_text(reports.team_rate(spark, data_dir))
    roster_scans = [line for line in text.splitlines() if "roster_fact.parquet" in line]
    assert roster_scans and all("height" not in line and "weight" not in line for line in roster_scans)
