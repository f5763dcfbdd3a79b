"""End-to-end tests for every CLI subcommand."""

import shlex
import signal
import subprocess
import sys
import threading
from pathlib import Path

import pytest

import txflow
from tests.made_up import make_trip_line
from tests.support import write_files
from txflow.cli import build_parser, streams
from txflow.sources.topics import KafkaTopic

CARD_SOURCE_ARGS = "--source {tables}/card_messages.parquet"
STREAM_ARGS = "--output {out} --until-caught-up"
FORWARDING_ARGS = f"{CARD_SOURCE_ARGS} --sink {{out}} --state {{out}}-state"
ENRICH_COMMAND = f"stream-card-enrich {FORWARDING_ARGS} --until-caught-up"

# Map each command line to its expected stdout or to a glob under the output directory.
EXPECTED_STDOUT = {
    "word-count --input {retail} --output {out}": "words: 6 rows",
    "card-ingest --input {tables}/card_messages.parquet --output {out}": "quarantine: ",
    f"card-ledger-upsert {CARD_SOURCE_ARGS} --output {{out}} --start-from {{ledger}}": "ledger: ",
    "student-transcripts --input {tables}/student_scores.parquet --output {out} --subject X": " 0 ",
    "retail-strict-load --input {retail} --output {out}": "refused_files: 0 rows",
    "retail-clean-load --input {retail} --output {out}": "accepted: 1 rows",
    "retail-monthly-report --input {retail} --output {out} --threshold 5": "high_value: 1 rows",
    "retail-load-and-report --input {retail} --output {out}": "months: 1 rows",
    "retail-monthly-refresh --input {retail} --output {out}": "2014-01-01",
    "taxi-ingest --input {taxi} --output {out}": "accepted: 1 rows",
    "taxi-totals --input {taxi} --output {out}": "header",
    "taxi-merge --input {taxi} --output {out}": "2024-03-10",
    "taxi-backfill --input {trips} --output {out} --last-date 2020-01-01": " 0 ",
    "publish-statuses --input {tables}/events.parquet --broker {out} --topic health": "health",
    "count-characters {retail}/1.csv {out}/none.txt": "false",
    "preview --input {taxi} --lines 1": "VendorID",
    "greet Ann 'Bartholomew of the long name'": "Hello, Bartholomew of the long name!",
    "query typed_sums --data-dir {tables}": "salary_sum",
    "query subject_average_score --data-dir {tables} --set subject_name=Law --rows 1": "Law",
    "query healthy_dog_average_age --data-dir {tables} --set sample_sizes=3,77": "|77 ",
    "query top_chars --data-dir {tables} --set count=99 --rows 99": "128512",
}
EXPECTED_OUTPUT_GLOBS = {
    ENRICH_COMMAND: "delivery-*",
    f"stream-card-ledger {CARD_SOURCE_ARGS} --start-from {{ledger}} {STREAM_ARGS}": "ledger/v*1",
    f"stream-card-dedup {CARD_SOURCE_ARGS} {STREAM_ARGS}": "records/v*",
    f"stream-card-hourly-totals {CARD_SOURCE_ARGS} {STREAM_ARGS}": "late/v*",
    f"stream-card-account-totals {CARD_SOURCE_ARGS} {STREAM_ARGS}": "totals/v*",
    f"stream-card-velocity {CARD_SOURCE_ARGS} {STREAM_ARGS}": "alerts/v*",
    f"stream-card-sessions {CARD_SOURCE_ARGS} {STREAM_ARGS}": "sessions/v*",
    f"stream-card-alerts {CARD_SOURCE_ARGS} --ledger {{ledger}} {STREAM_ARGS}": "alerts/v*",
    f"stream-card-hot-keys {CARD_SOURCE_ARGS} {STREAM_ARGS}": "days/v*",
    f"stream-taxi-hourly-totals --input {{taxi}} {STREAM_ARGS}": "hours/v*",
    f"stream-taxi-closed-hours --input {{taxi}} {STREAM_ARGS}": "closed/v*",
    f"stream-taxi-busy-zones --input {{taxi}} --max-error 0.1 {STREAM_ARGS}": "leaders/v*",
    f"stream-word-counts --input {{retail}} {STREAM_ARGS}": "counts/v*",
    "query credit_check --data-dir {tables} --output {out}/checked": "checked",
}


@pytest.fixture
def run(spark, folder_of, tmp_path):
    trips_csv = f"VendorID\n{make_trip_line('2024-03-10 02:30:00')}"
    paths = {
        "tables": folder_of("hostile"),
        "ledger": f"{folder_of('hostile')}/card_ledger.parquet",
        "trips": f"{folder_of('hostile')}/taxi_trips.parquet",
        "retail": write_files(
            tmp_path / "retail", {"1.csv": "header\nC1,15-Jan-14,98"}
        ),
        "taxi": write_files(tmp_path / "taxi", {"1.csv": trips_csv}),
        "out": tmp_path / "out",
    }

    def parse_and_run(line):
        args = build_parser().parse_args(shlex.split(line.format(**paths)))
        args.run(spark, args)

    return parse_and_run


@pytest.mark.parametrize("line", EXPECTED_STDOUT, ids=lambda line: line.split()[0])
def test_command_prints_expected_output(run, capsys, line):
    run(line)
    assert EXPECTED_STDOUT[line] in capsys.readouterr().out


@pytest.mark.parametrize(
    "line", EXPECTED_OUTPUT_GLOBS, ids=lambda line: line.split()[0]
)
def test_command_writes_expected_files(run, tmp_path, line):
    run(line)
    assert list(tmp_path.glob(f"out/{EXPECTED_OUTPUT_GLOBS[line]}/*.parquet"))


@pytest.mark.parametrize(
    ("jobs", "question", "answer"),
    [
        (
            ["word-sketch --input {retail} --output {out}"],
            "word-lookup --input {out} JAN",
            "|jan|1|6|",
        ),
        (
            [
                "taxi-merge --input {taxi} --output {out}",
                "taxi-route-sketches --input {out} --output {out}",
            ],
            "taxi-route-lookup --input {out} --month 2024-03-31 --route 7 9",
            "|2024-03-01|7|9|1|1|",
        ),
        ([ENRICH_COMMAND], f"audit-card-enrich {FORWARDING_ARGS}", "|2024-03-09|"),
        (
            [f"stream-word-counts --input {{taxi}} {STREAM_ARGS}"],
            "export word-counts --input {out}",
            "|n|1|",
        ),
        (
            [
                *["taxi-ingest --input {taxi} --output {out}"] * 2,
                "taxi-backfill --input {out} --output {out}",
            ],
            "export taxi-backfill --input {out}",
            "|7|1|10.0|",
        ),
        (
            ["retail-clean-load --input {retail} --output {out}"] * 2,
            "retail-report median-by-month --input {out}",
            "|2014-01-01|1|98.0|",
        ),
        (
            [
                f"card-ledger-history {CARD_SOURCE_ARGS} --output {{out}} --start-from {{ledger}}"
            ],
            "card-ledger-as-of 2020-01-01T00:00:00 --input {out} --rows 500",
            "|699|",
        ),
    ],
    ids=lambda param: param[0].split()[0] if isinstance(param, list) else "",
)
def test_command_reads_upstream_output(run, capsys, jobs, question, answer):
    for line in [*jobs, question]:
        run(line)
    assert answer in capsys.readouterr().out.replace(" ", "")


def test_enrich_uses_default_topics_and_client_id(run, monkeypatch):
    topics = []
    monkeypatch.setattr(
        streams.card_enrich, "start", lambda _, *args: topics.extend(args[:2])
    )
    monkeypatch.setattr(streams, "follow_until_signal", lambda _: None)
    run("stream-card-enrich --state {out}")
    client_config = {"client.id": "kafka-streams-client-0"}
    topic_names = "input_topic", "output_topic"
    assert topics == [
        KafkaTopic(name, "localhost:9092", client_config) for name in topic_names
    ]


def test_superseded_lists_directories_without_deleting_them(run, capsys, tmp_path):
    names = ["v0000000000", "v0000000001", "v0000000000-0000000001", "v0000000002"]
    for name in names:
        (tmp_path / "out" / name).mkdir(parents=True)
    run("superseded {out}")
    assert [Path(line).name for line in capsys.readouterr().out.split()] == names[:2]
    assert len(list(tmp_path.glob("out/*"))) == len(names)


def test_unknown_parameter_error_lists_valid_parameters(run):
    with pytest.raises(SystemExit, match="pass_mark"):
        run("query credit_check --data-dir {tables} --set mark=1")


def test_sigterm_stops_stream_after_current_batch(spark, run, tmp_path):
    original_handler = signal.getsignal(signal.SIGTERM)
    finished = threading.Event()

    def send_sigterm_after_write():
        while not finished.wait(0.1):
            if (
                list(tmp_path.glob("out/days/v*"))
                and signal.getsignal(signal.SIGTERM) != original_handler
            ):
                signal.pthread_kill(threading.main_thread().ident, signal.SIGTERM)
                return

    threading.Thread(target=send_sigterm_after_write).start()
    try:
        run(f"stream-card-hot-keys {CARD_SOURCE_ARGS} --output {{out}}")
    finally:
        finished.set()

    assert not spark.streams.active
    assert (tmp_path / "out" / "_progress" / "commits" / "0").exists()
    assert signal.getsignal(signal.SIGTERM) == original_handler


def test_package_runs_as_module():
    result = subprocess.run(
        [sys.executable, "-m", "txflow", "greet", "Ann"],
        cwd=Path(txflow.__file__).parent.parent,
        capture_output=True,
        text=True,
        timeout=300,
        check=True,
    )
    assert "Hello, Ann!" in result.stdout
