"""Fully synthetic edge-case dataset with many deliberately malformed log lines.

Timestamps are coarse-grained so that ties and gaps of exactly 30 minutes, 2 hours and 48 hours are
common. The log is heavily skewed toward one account, one partition and one duplicated line.
"""

import random
from datetime import datetime, timedelta
from decimal import Decimal

from tests.support.tables import MISSING, LogRecord, at, make_log_line, format_timestamp

PROVINCES = [
    ("100", "North"),
    ("064", "South"),
    ("200", "North"),
    ("300", "澜垣"),
    ("4", "Idle"),
]
PARTITIONS = {
    ("topup_app", 0): 16_300,
    ("topup_app", 1): 2**32 - 50,
    ("topup_web", 0): 0,
    ("topup_shop", 7): 100,
}
GROUPS = ["monitor", "Monitor", "trial"]
WORDS = [
    "hadoop",
    "Hadoop",
    "hadoop ",
    "php",
    "café",
    "cafe\N{COMBINING ACUTE ACCENT}",
    "",
    None,
]

_MALFORMED_LINES = [
    None,
    "",
    " \n",
    "[1]",
    "null",
    '{"serviceName":',
    "{} x",
    "{}",
    "{'a':1}",
]
_INVALID_FIELD_OVERRIDES = [
    {"bussinessRst": MISSING},
    {"bussinessRst": None},
    {"requestId": "20240225"},
    {"requestId": "2024"},
    {"requestId": "20241325000000000"},
    {"receiveNotifyTime": "2024022500000000"},
    {"chargefee": "NaN"},
    {"chargefee": MISSING},
    {"provinceCode": MISSING},
    {"provinceCode": None},
    {"serviceName": " reChargeNotifyReq"},
    {
        "serviceName": "RECHARGENOTIFYREQ",
        "extra": {"provinceCode": [1, "}"]},
        "flag": True,
    },
]


def generate_edge_case_tables():
    rng = random.Random(7)
    log = _generate_log(rng)
    return {
        "recharge_log": log,
        "province_codes": PROVINCES,
        "streaming_offset": _generate_stored_offsets(rng, log),
        "offset_commits": _generate_commits(rng, log),
        "counter_writes": _generate_counter_writes(rng),
        "counter_store": _generate_counter_store(rng),
        "wordcount": [
            (word, count) for word in WORDS for count in (1, 1, None, 2**31 - 1)
        ],
        "wordcount_changes": _generate_word_changes(rng),
    }


def _generate_log(rng):
    entries = [
        entry
        for order_index in range(450)
        for entry in _generate_order_lines(rng, order_index)
    ]
    entries += [
        (at(hours=rng.randrange(40, 60)), "reseller", make_log_line(at(hours=41)))
    ] * 300
    # Add late duplicates after gaps of exactly and just over 48 hours, and two clock-skewed records.
    for day, gap in enumerate(
        [timedelta(hours=48), timedelta(hours=48, microseconds=1)]
    ):
        payload = make_log_line(datetime(2024, 2, 10 + day))
        entries += [(at(days=6), "late", payload), (at(days=6) + gap, "late", payload)]
    entries += [
        (at(days=5), "clock", make_log_line(datetime(year, 1, 1)))
        for year in (2000, 2037)
    ]
    entries += [
        (
            at(days=9, hours=8),
            None,
            make_log_line(serviceName="sendRechargeReq", suffix="open"),
        )
    ]

    # Add jitter so that offset order only approximates arrival order.
    entries.sort(key=lambda entry: entry[0] + timedelta(hours=rng.randrange(6)))
    offsets, log = dict(PARTITIONS), []
    for entry in entries:
        partition = rng.choices(list(PARTITIONS), [5, 2, 2, 1])[0]
        offsets[partition] += rng.choices([1, 2, 20_000, 2**33], [200, 6, 2, 1])[0]
        log.append(LogRecord(*partition, offsets[partition], *entry))
    return log


def _generate_order_lines(rng, order_index):
    started_at = at(
        days=rng.choice([0, 1, 1, 2, 4, 5, 7, 8, 9]),
        hours=rng.choice([0, 0, 1, 2, 4, 23]) % (5 if order_index % 2 else 24),
        minutes=rng.choice([0, 0, 5, 30, 59]),
        milliseconds=rng.choice([0, 0, 0, 1]),
    )
    started_at = min(started_at, at(days=9, hours=4))
    account = rng.choice(["reseller", "reseller", "", None, f"acct-{order_index % 9}"])
    order = {
        "started": started_at,
        "suffix": f"-{order_index}",
        "provinceCode": rng.choice(
            ["100", "100", "100", 200, "064", "64", "300", "", " 100"]
        ),
        "channelCode": rng.choice(["app", "web", MISSING]),
        "chargefee": rng.choice(["10", 12.5, "1e2", " 0.0000005 ", "-3.25", 30]),
    }

    def sample_arrival_time():
        delay_seconds = rng.choices(
            [0, 2, 60, 600, 660, 1800, 3600, 172_800], [9, 4, 2, 2, 2, 3, 1, 1]
        )
        return min(
            started_at + timedelta(seconds=delay_seconds[0]), at(days=9, hours=8)
        )

    lines = []
    for service in ("sendRechargeReq", "payNotifyReq"):
        for _ in range(rng.choice([0, 1, 1, 1, 2])):
            overrides = rng.choices(
                [{}, {"provinceCode": "999"}, {"chargefee": "7"}], [8, 1, 1]
            )[0]
            lines.append(make_log_line(**{**order, **overrides}, serviceName=service))
    for _ in range(rng.choice([0, 1, 1, 1, 2, 3])):
        outcome = {
            "bussinessRst": rng.choices(
                ["0000", "0001", "0000 ", 0, ""], [9, 7, 1, 1, 1]
            )[0],
            "took_ms": rng.choices([1500, 0, -40, 20_000, 7_200_000], [12, 1, 1, 3, 1])[
                0
            ],
            "chargefee": rng.choice([order["chargefee"]] * 3 + ["99"]),
        }
        if order_index % 3 == 0:
            outcome["requestId"] = (
                format_timestamp(at(days=1)) + f"retry{order_index % 40}"
            )
            outcome["retryOf"] = rng.choice(
                ["", format_timestamp(at(days=1)) + f"retry{order_index % 47}"]
            )
        invalid_fields = (
            rng.choice(_INVALID_FIELD_OVERRIDES)
            if started_at >= at(days=1) and rng.random() < 0.2
            else {}
        )
        lines.append(make_log_line(**{**order, **outcome, **invalid_fields}))
    if started_at >= at(days=1) and rng.random() < 0.1:
        lines.append(rng.choice(_MALFORMED_LINES))
    return [(sample_arrival_time(), account, payload) for payload in lines]


def _get_partition_offsets(log, partition):
    return [record.record_offset for record in log if record[:2] == partition]


def _generate_stored_offsets(rng, log):
    stored_offsets = [("retired", 0, 5, "monitor"), ("topup_shop", 7, 2**50, "monitor")]
    stored_offsets += [
        ("topup_app", 0, _get_partition_offsets(log, ("topup_app", 0))[40], "monitor")
    ]
    stored_offsets += [("topup_app", 1, 3, "monitor")]
    for partition in PARTITIONS:
        offsets = _get_partition_offsets(log, partition)
        resume_offsets = [
            0,
            offsets[-1],
            offsets[-1] + 1,
            *(offset + 1 for offset in rng.sample(offsets, 6)),
        ]
        stored_offsets += [
            (*partition, offset, f"trial-{index}")
            for index, offset in enumerate(resume_offsets)
        ]
    return stored_offsets


def _generate_commits(rng, log):
    commits = []
    for group in GROUPS:
        for partition in list(PARTITIONS)[: 2 if group == "trial" else None]:
            offsets, start = _get_partition_offsets(log, partition), 0
            for step in range(25):
                start = rng.choices(
                    [start, 0, start + 9, max(0, start - 9)], [12, 1, 2, 2]
                )[0]
                end = max(0, start + rng.choice([0, 1, 15, 40, -3]))
                offset_range = [
                    offsets[min(index, len(offsets) - 1)] for index in (start, end)
                ]
                committed_at = at(
                    hours=step // 2 * 17, microseconds=rng.choice([0, 0, 999])
                )
                commits.append(
                    (len(commits), group, *partition, *offset_range, committed_at)
                )
                start = end
    commits += rng.choices(commits, k=20) + [commits[3]] * 100
    return rng.sample(commits, len(commits))


def _list_counter_fields():
    return [
        *(("A-20240224", field) for field in ("total", "success", "money", "Total")),
        *(("A-20240225", field) for field in ("success", "cost")),
        *(("B-20240224", field) for field in ("total07", "success07", "success7")),
        *(("C-20240224", field) for field in ("North", "")),
        *(("D-20240224", field) for field in ("C:0759", "M:0759", "M:0759\n")),
        *(("S-20240224", field) for field in ("", "x")),
        *(
            (key, "total")
            for key in ("a-20240224", "A-2024", "A-20240224\n", "", "S-old")
        ),
    ]


def _generate_counter_writes(rng):
    hours = [0, 0.5, 48.5, 49, 97, 146, 146.25, 194.25, 200]
    batch_times = [at(hours=hour) for hour in hours] + [at(hours=97, microseconds=1)]
    writes = []
    for write_id in range(90):
        batch_id = rng.randrange(len(batch_times))
        amount = Decimal(rng.choice(["1", "1", "0", "-1", "2.000001"]))
        writes.append(
            (
                write_id,
                batch_id,
                batch_times[batch_id],
                *rng.choice(_list_counter_fields()),
                amount,
            )
        )
    complete_batch = [
        ("A", "success"),
        ("B", "success07"),
        ("C", "North"),
        ("D", "C:0759"),
    ]
    for index, (key_prefix, field) in enumerate(complete_batch, 100):
        writes.append(
            (index, 99, batch_times[-2], f"{key_prefix}-20240301", field, Decimal(2))
        )
    writes += rng.choices(writes, k=15) + [writes[0]] * 50
    return rng.sample(writes, len(writes))


def _generate_counter_store(rng):
    expiry_times = [None, at(hours=-1), at(hours=0.5), at(hours=200), at(hours=500)]
    fields = _list_counter_fields() + [
        (f"A-2024020{day}", "total") for day in range(1, 10)
    ]
    fields += [
        ("A-20240301", "total"),
        ("B-20240301", "total07"),
        ("C-20240301", "North"),
    ]
    return [(*counter, Decimal(100), rng.choice(expiry_times)) for counter in fields]


def _generate_word_changes(rng):
    valid_counts = ["1", "+7", "-0", "007", None, "2147483647", "-2147483648"]
    invalid_counts = ["2147483648", " 1", "1.0", "", "1\n", "١"]
    changes = []
    for change_id in range(150):
        operation = rng.choices(["insert", "delete", "Insert"], [40, 8, 1])[0]
        count = rng.choice(invalid_counts if rng.random() < 0.08 else valid_counts)
        row = (operation, rng.choice(WORDS), None if operation == "delete" else count)
        changes.append((change_id, change_id // 3 + rng.randrange(3), *row))
    return rng.sample(changes, len(changes))
