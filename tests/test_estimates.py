"""Test sketches against exact results, and models against simple baselines on held-out days."""

import math
import random
from collections import defaultdict
from datetime import datetime, timedelta
from itertools import product
from statistics import fmean

import pytest

from tests.support.compare import query_rows, collect_sorted_rows
from tests.support.tables import append_table_file, at, make_log_line, records
from topupwatch.jobs.audience import approx_distinct_accounts
from topupwatch.models.failure_risk import failure_risk_model
from topupwatch.models.traffic_shapes import province_traffic_clusters
from topupwatch.models.volume_forecast import hourly_volume_forecast
from topupwatch.plans.accounts import approx_heavy_accounts
from topupwatch.plans.timing import approx_duration_percentiles, slow_order_limits
from topupwatch.streaming.anomalies import MinuteAnomalies, minute_anomaly_model


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_accounts_are_within_five_percent(spark, data_dir):
    exact_rows = query_rows(
        data_dir,
        """WITH seen AS (
               SELECT day, started_at::DATE AS date, province, account_key
               FROM named_facts WHERE account_key IS NOT NULL)
           SELECT day, province, count(*), count(DISTINCT account_key),
                  (SELECT count(DISTINCT account_key) FROM seen AS week
                   WHERE week.province = seen.province AND seen.date - week.date BETWEEN 0 AND 6)
           FROM seen GROUP BY day, date, province""",
    )
    assert collect_sorted_rows(approx_distinct_accounts(spark, data_dir)) == [
        (*row[:3], *(pytest.approx(count, rel=0.05, abs=2) for count in row[3:]))
        for row in exact_rows
    ]


def test_approx_percentiles_are_within_rank_tolerance(spark, data_dir):
    exact_rows = query_rows(
        data_dir,
        """SELECT day, coalesce(hour, 'all'), list(cost_ms ORDER BY cost_ms)
           FROM facts WHERE success = 1 GROUP BY GROUPING SETS ((day, hour), (day))""",
    )
    result = collect_sorted_rows(approx_duration_percentiles(spark, data_dir))
    assert [row[:3] for row in result] == [
        (day, hour, len(durations)) for day, hour, durations in exact_rows
    ]
    for (*_, size, p50, p95, p99), (*_, durations) in zip(result, exact_rows):
        tolerance = 1 + size // 200
        for percentile, value in {50: p50, 95: p95, 99: p99}.items():
            rank = math.ceil(percentile * size / 100)
            assert value in durations[max(0, rank - 1 - tolerance) : rank + tolerance]


def assert_heavy_hitters_found(spark, data_dir):
    query = "SELECT account_key, count(*) FROM facts WHERE account_key IS NOT NULL GROUP BY ALL"
    exact_counts = dict(query_rows(data_dir, query))
    total = sum(exact_counts.values())
    heavy_hitters = collect_sorted_rows(approx_heavy_accounts(spark, data_dir))
    assert {row[0] for row in heavy_hitters} >= {
        key for key in exact_counts if exact_counts[key] >= 0.005 * total
    }
    for account, estimate, reported_total in heavy_hitters:
        assert exact_counts[account] >= 0.004 * total
        assert (estimate, reported_total) == (
            pytest.approx(exact_counts[account], abs=0.001 * total),
            total,
        )


def test_finds_all_heavy_hitters(spark, data_dir):
    assert_heavy_hitters_found(spark, data_dir)


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark, data_with):
    accounts = [f"small-{i}" for i in range(29_000)]
    accounts += ["big"] * 731 + ["just in"] * 150 + ["just out"] * 119
    random.Random(9).shuffle(accounts)
    (record,) = records(make_log_line())
    log = [
        record._replace(record_offset=i, account_key=key)
        for i, key in enumerate(accounts)
    ]
    assert_heavy_hitters_found(spark, data_with(recharge_log=log))


def test_slow_order_limits_contain_all_inliers(spark, data_dir):
    durations = dict(
        query_rows(
            data_dir,
            "SELECT province_code, list(cost_ms) FROM facts WHERE success = 1 GROUP BY 1",
        )
    )
    result = collect_sorted_rows(slow_order_limits(spark, data_dir))
    assert [row[0] for row in result] == sorted(durations)
    for code, inlier_count, outlier_count, mean, limit in result:
        inliers = [
            duration
            for duration in durations[code]
            if abs(duration - mean) <= (limit - mean) * (1 + 1e-9)
        ]
        assert (inlier_count, inlier_count + outlier_count) == (
            len(inliers),
            len(durations[code]),
        )
        assert mean == pytest.approx(fmean(inliers))


def log_loss(outcomes):
    return -fmean(math.log(risk if failed else 1 - risk) for failed, risk in outcomes)


def assert_risk_meets_smoothed_baseline(spark, data_dir):
    baseline = query_rows(
        data_dir,
        """SELECT 1 - success,
                  (count(*) FILTER (day < '20240303' AND success = 0) OVER pair + 1)
                  / (count(*) FILTER (day < '20240303') OVER pair + 10)
           FROM facts WINDOW pair AS (PARTITION BY province_code, channel_code)
           QUALIFY day >= '20240303'""",
    )
    predictions = collect_sorted_rows(
        failure_risk_model(spark, data_dir).select("failed", "risk")
    )
    assert len(predictions) == len(baseline) >= 1000
    assert log_loss(predictions) <= 1.01 * log_loss(baseline)


def test_failure_risk_meets_smoothed_baseline(spark, sample_dir):
    assert_risk_meets_smoothed_baseline(spark, sample_dir)


def test_failure_risk_captures_province_channel_interactions(spark, data_with):
    rng, log = random.Random(12), []
    for day, code, channel, _ in product(range(10), range(10), range(4), range(13)):
        is_failure = rng.random() < (0.9 if (code + channel) % 4 == 0 else 0.01)
        fields = {"provinceCode": code, "channelCode": channel}
        log.append(
            make_log_line(
                at(days=day), bussinessRst="1" if is_failure else "0000", **fields
            )
        )
    assert_risk_meets_smoothed_baseline(spark, data_with(recharge_log=records(*log)))


def test_failure_risk_avoids_label_leakage_and_handles_unseen_categories(
    spark, data_with
):
    train_lines = [make_log_line(bussinessRst="1", provinceCode="risky")] * 30 + [
        make_log_line(provinceCode="safe")
    ] * 30
    holdout_lines = [
        make_log_line(at(days=8), provinceCode=code, bussinessRst=result_code)
        for code in ("safe", "unseen", "risky")
        for result_code in ("0000", "1")
    ]
    predictions_df = failure_risk_model(
        spark, data_with(recharge_log=records(*train_lines, *holdout_lines))
    )
    risks = [
        risk
        for _, risk in collect_sorted_rows(
            predictions_df.select("record_offset", "risk")
        )
    ]
    assert risks[0::2] == risks[1::2]
    assert 0 < risks[0] < risks[2] < risks[4] < 1


def test_forecast_meets_hourly_mean_baseline(spark, sample_dir):
    history = query_rows(
        sample_dir,
        """SELECT province_code, hour, count(*) / 8 FROM facts
           WHERE day BETWEEN '20240224' AND '20240302' GROUP BY ALL""",
    )
    means = {(code, hour): mean for code, hour, mean in history}
    result = collect_sorted_rows(hourly_volume_forecast(spark, sample_dir))
    assert len(result) == 31 * 48 and min(row[4] for row in result) >= 0
    assert [row[:4] for row in result if row[3]] == query_rows(
        sample_dir,
        """SELECT province_code, day, hour, count(*)
           FROM facts SEMI JOIN province_codes USING (province_code)
           WHERE day IN ('20240303', '20240304') GROUP BY ALL""",
    )
    forecast_error = sum(abs(total - forecast) for *_, total, forecast in result)
    baseline_error = sum(
        abs(total - means.get((code, hour), 0)) for code, _, hour, total, _ in result
    )
    assert forecast_error <= 1.1 * baseline_error


def test_forecast_preserves_daily_peak_and_suppresses_one_off_spike(spark, data_with):
    log = [make_log_line(at(days=day, hours=9)) for day in range(8)] * 50 + [
        make_log_line(at(hours=20))
    ] * 400
    data_dir = data_with(recharge_log=records(*log), province_codes=[("100", "North")])
    forecast = dict(
        collect_sorted_rows(
            hourly_volume_forecast(spark, data_dir).select("hour", "forecast")
        )
    )
    assert forecast.pop("09") == 50 and forecast.pop("20") < 1
    assert set(forecast.values()) == {0}


def test_profiles_are_assigned_to_nearest_centroid(spark, data_dir):
    province_days = query_rows(
        data_dir,
        "SELECT day, province_code, list(hour::INT) FROM facts GROUP BY ALL HAVING count(*) >= 5",
    )
    result = collect_sorted_rows(province_traffic_clusters(spark, data_dir))
    assert [row[:3] for row in result] == [
        (day, code, len(hours)) for day, code, hours in province_days
    ]
    profiles = [
        [hours.count(hour) / len(hours) for hour in range(24)]
        for *_, hours in province_days
    ]
    members = defaultdict(list)
    for row, profile in zip(result, profiles):
        members[row[3]].append(profile)
    centroids = {
        cluster_id: [fmean(shares) for shares in zip(*members[cluster_id])]
        for cluster_id in members
    }
    assert centroids.keys() == {0, 1, 2}
    for (*_, cluster_id, distance), profile in zip(result, profiles):
        assert distance == pytest.approx(
            math.dist(profile, centroids[cluster_id]), abs=1e-6
        )
        assert (
            distance
            <= min(math.dist(profile, centroid) for centroid in centroids.values())
            + 1e-6
        )


@pytest.mark.parametrize(
    ("hours", "clusters"), [([3, 3], [0, 0]), ([3, 3, 9], [0, 0, 1])]
)
def test_fewer_than_k_distinct_profiles_get_separate_clusters(
    spark, data_with, hours, clusters
):
    log = [
        make_log_line(at(days=day, hours=hour))
        for day, hour in enumerate(hours)
        for _ in range(5)
    ]
    result = collect_sorted_rows(
        province_traffic_clusters(spark, data_with(recharge_log=records(*log)))
    )
    assert [int(row[3] != result[0][3]) for row in result] == clusters
    assert {row[4] for row in result} == {0}


def test_sketch_scales_with_share_threshold_and_rejects_too_small_values(
    spark, data_with
):
    (record,) = records(make_log_line())
    log = [record._replace(record_offset=i, account_key=str(i)) for i in range(8000)]
    data_dir = data_with(recharge_log=log)
    assert approx_heavy_accounts(spark, data_dir, least_share=0.0001).count() == 8000
    with pytest.raises(ValueError, match="least_share"):
        approx_heavy_accounts(spark, data_dir, least_share=1e-7)


OUTAGE, FAILING, SLOW = (at(days=3, minutes=minute) for minute in (10, 20, 30))
INJECTED_ANOMALIES = [
    (OUTAGE, "volume"),
    (FAILING, "success_rate"),
    (SLOW, "typical_ms"),
]


def make_log_with_anomalies():
    rng, log = random.Random(10), []
    for minute_start in (
        at(days=day, minutes=minute) for day in range(4) for minute in range(60)
    ):
        for _ in range(0 if minute_start == OUTAGE else rng.randint(25, 35)):
            is_failure = rng.random() < (0.8 if minute_start == FAILING else 0.05)
            duration_ms = round(
                rng.lognormvariate(9 if minute_start == SLOW else 7, 0.5)
            )
            payload = make_log_line(
                minute_start,
                took_ms=duration_ms,
                bussinessRst="1" if is_failure else "0000",
            )
            log.append((minute_start + timedelta(seconds=1), payload))
    return records(*log, (at(), None), (at(days=3, hours=2), None))


def test_detects_injected_anomalies_without_false_positives(spark, data_with):
    alerts_df = minute_anomaly_model(
        spark, data_with(recharge_log=make_log_with_anomalies())
    )
    assert (
        collect_sorted_rows(alerts_df.select("minute_start", "measure"))
        == INJECTED_ANOMALIES
    )


def test_incremental_runs_match_single_batch_and_rewrite_only_affected_partitions(
    spark, data_with, output_dir
):
    log = make_log_with_anomalies()
    data_dir = data_with()
    baseline_table = MinuteAnomalies(spark, output_dir).norms
    for start_hour, end_hour in [(24, 48), (72, 72.5), (0, 24), (48, 72), (72.5, 99)]:
        files_before = set(baseline_table.read().inputFiles())
        batch = [
            r for r in log if at(hours=start_hour) <= r.arrived_at < at(hours=end_hour)
        ]
        append_table_file(data_dir, "recharge_log", batch)
        alerts_df = minute_anomaly_model(spark, data_dir, output_dir)
    assert collect_sorted_rows(alerts_df) == collect_sorted_rows(
        minute_anomaly_model(spark, data_dir)
    )
    changed_files = files_before ^ set(baseline_table.read().inputFiles())
    assert files_before - changed_files and {
        path.split("/")[-2] for path in changed_files
    } == {"day_no=19780"}


def test_outlier_arrival_years_add_bounded_baseline_rows(spark, data_with, output_dir):
    timestamps = [datetime(1970, 1, 1), at(), at(days=1), datetime(2037, 1, 1)]
    data_dir = data_with(
        recharge_log=records(*((ts, make_log_line(ts)) for ts in timestamps))
    )
    minute_anomaly_model(spark, data_dir, output_dir)
    assert MinuteAnomalies(spark, output_dir).norms.read().count() == 24 * (6 + 7)
