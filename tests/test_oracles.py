"""Every query with a DuckDB statement agrees with it on the small tables and
on the odd copy (NULLs, repeated rows and keys)."""

import pytest
from compare import duck, mismatches
from conftest import data_dir

from rockframe.plans import jobs, raw_reports, series_reports, stage_reports

TWTT = {c: 1e-3 for c in ("pdmp_twtt", "pin_twtt", "po_twtt")}

CASES = {
    "head_means": (series_reports.head_means, series_reports.HEAD_MEANS_SQL),
    "tail_means": (series_reports.tail_means, series_reports.TAIL_MEANS_SQL),
    "mid_means": (series_reports.mid_means, series_reports.MID_MEANS_SQL),
    "mean_drifts": (series_reports.mean_drifts, series_reports.MEAN_DRIFTS_SQL),
    "total_means": (series_reports.total_means, series_reports.TOTAL_MEANS_SQL),
    "variances": (series_reports.variances, series_reports.VARIANCES_SQL),
    "skewnesses": (series_reports.skewnesses, series_reports.SKEWNESSES_SQL),
    "kurtoses": (series_reports.kurtoses, series_reports.KURTOSES_SQL),
    "one_sample_t": (series_reports.one_sample_t_tests, series_reports.ONE_SAMPLE_T_SQL),
    "two_sample_t": (series_reports.two_sample_t_tests, series_reports.TWO_SAMPLE_T_SQL),
    "kruskal_wallis": (series_reports.kruskal_wallis, series_reports.KRUSKAL_WALLIS_SQL),
    "slice_windows": (series_reports.slice_windows, series_reports.SLICE_WINDOWS_SQL),
    "series_long_format": (series_reports.series_long_format,
                           series_reports.SERIES_LONG_FORMAT_SQL),
    "dedupe_cycles": (jobs.dedupe_cycles, stage_reports.DEDUPE_CYCLES_SQL),
    "length_profile": (stage_reports.length_profile, stage_reports.LENGTH_PROFILE_SQL),
    "individual_length_profile": (stage_reports.individual_length_profile,
                                  stage_reports.INDIVIDUAL_LENGTH_PROFILE_SQL),
    "common_length": (stage_reports.common_length, stage_reports.COMMON_LENGTH_SQL),
    "probe_series_length": (stage_reports.probe_series_length,
                            stage_reports.PROBE_SERIES_LENGTH_SQL),
    "cycle_length_histogram": (stage_reports.cycle_length_histogram,
                               stage_reports.CYCLE_LENGTH_HISTOGRAM_SQL),
    "label_cast": (stage_reports.label_cast, stage_reports.LABEL_CAST_SQL),
    "unknown_labels": (stage_reports.unknown_labels, stage_reports.UNKNOWN_LABELS_SQL),
    "cycle_quality_report": (stage_reports.cycle_quality_report,
                             stage_reports.CYCLE_QUALITY_REPORT_SQL),
    "count_cycles": (stage_reports.count_cycles, stage_reports.COUNT_CYCLES_SQL),
    "units_without_cycles": (stage_reports.units_without_cycles,
                             stage_reports.UNITS_WITHOUT_CYCLES_SQL),
    "sensor_coverage_by_unit": (stage_reports.sensor_coverage_by_unit,
                                stage_reports.SENSOR_COVERAGE_BY_UNIT_SQL),
    "class_feature_summary": (stage_reports.class_feature_summary,
                              stage_reports.CLASS_FEATURE_SUMMARY_SQL),
    "individual_feature_summary": (stage_reports.individual_feature_summary,
                                   stage_reports.INDIVIDUAL_FEATURE_SUMMARY_SQL),
    "kind_comparison": (stage_reports.kind_comparison, stage_reports.KIND_COMPARISON_SQL),
    "fault_class_counts": (stage_reports.fault_class_counts,
                           stage_reports.FAULT_CLASS_COUNTS_SQL),
    "site_fault_rates": (stage_reports.site_fault_rates, stage_reports.SITE_FAULT_RATES_SQL),
    "class_mean_waveform": (stage_reports.class_mean_waveform,
                            stage_reports.CLASS_MEAN_WAVEFORM_SQL),
    "class_feature_histogram": (stage_reports.class_feature_histogram,
                                stage_reports.CLASS_FEATURE_HISTOGRAM_SQL),
    "trim_cycles": (None, stage_reports.TRIM_CYCLES_SQL),
    "trim_cycles_all_sensors": (None, stage_reports.TRIM_CYCLES_ALL_SENSORS_SQL),
    "list_sensor_files": (raw_reports.list_sensor_files, raw_reports.LIST_SENSOR_FILES_SQL),
    "rejected_files": (jobs.rejected_files, raw_reports.REJECTED_FILES_SQL),
    "delivery_diff": (raw_reports.delivery_diff, raw_reports.DELIVERY_DIFF_SQL),
    "latest_deliveries": (raw_reports.latest_deliveries, raw_reports.LATEST_DELIVERIES_SQL),
    "delivery_timeline": (raw_reports.delivery_timeline, raw_reports.DELIVERY_TIMELINE_SQL),
    "late_deliveries": (raw_reports.late_deliveries, raw_reports.LATE_DELIVERIES_SQL),
    "parse_lines": (raw_reports.parse_lines, raw_reports.PARSE_LINES_SQL),
    "malformed_lines": (jobs.malformed_lines, raw_reports.MALFORMED_LINES_SQL),
    "align_sensors": (raw_reports.align_sensors, raw_reports.ALIGN_SENSORS_SQL),
    "label_conflicts": (raw_reports.label_conflicts, raw_reports.LABEL_CONFLICTS_SQL),
    "global_index": (raw_reports.global_index, raw_reports.GLOBAL_INDEX_SQL),
    "sensor_line_gaps": (raw_reports.sensor_line_gaps, raw_reports.SENSOR_LINE_GAPS_SQL),
    "unit_cycle_counts": (raw_reports.unit_cycle_counts, raw_reports.UNIT_CYCLE_COUNTS_SQL),
    "consolidate_cycles": (jobs.consolidate_cycles,
                           raw_reports.CONSOLIDATE_CYCLES_SQL),
}


def _query(name):
    fn, _ = CASES[name]
    return fn or getattr(jobs, name)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb(spark, name, folder):
    root = data_dir(folder)
    problems = mismatches(_query(name)(spark, root), duck(root), CASES[name][1], abs_cols=TWTT)
    assert not problems, problems
