"""Command line for the scheduled and live jobs: ``python -m linewatch <job> ...``.

Examples (paths may be local, HDFS or object-store URIs)::

    python -m linewatch refresh --root /wh --summary /marts/summary --log /marts/run_log
    python -m linewatch backfill-hours --root /wh --summary /marts/summary --log /marts/run_log \\
        --from "2024-06-10 00:00:00+00:00" --to "2024-06-12 00:00:00+00:00"
    python -m linewatch compact --root /wh --out /wh/telemetry_compacted
    python -m linewatch backfill-alerts --root /wh --out /marts/alert_history
    python -m linewatch ingest --root /wh --messages /marts/messages
    python -m linewatch ingest-and-summarise --root /wh --messages /marts/messages \\
        --summary /marts/summary --log /marts/run_log

The live jobs run until stopped, or with ``--once`` until all stored files are handled. They go
on from their checkpoint when started again::

    python -m linewatch monitor --root /wh --out /marts/alerts --checkpoint /chk/monitor
    python -m linewatch live-status --root /wh --out /marts/status --checkpoint /chk/status
    python -m linewatch maintain --root /wh --summary /marts/summary --log /marts/run_log \\
        --checkpoint /chk/maintain
    python -m linewatch live-ingest --root /wh --messages /marts/messages --checkpoint /chk/ingest
    python -m linewatch inbox-alerts --root /wh --messages /marts/messages --out /marts/message_alerts \\
        --checkpoint /chk/inbox_alerts
    python -m linewatch silence-alerts --root /wh --out /marts/silences --checkpoint /chk/silences

A failed summary run is audited in the run log and exits with status 1.
"""

from __future__ import annotations

import argparse
import sys

from linewatch.session import build_session


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="linewatch")
    sub = p.add_subparsers(dest="job", required=True)
    r = sub.add_parser("refresh", help="hourly OEE from all telemetry, merged and audited")
    r.add_argument("--root", required=True)
    r.add_argument("--summary", required=True)
    r.add_argument("--log", required=True)
    b = sub.add_parser("backfill-hours", help="recompute and merge a range of hours")
    b.add_argument("--root", required=True)
    b.add_argument("--summary", required=True)
    b.add_argument("--log", required=True)
    b.add_argument("--from", dest="from_hour", required=True)
    b.add_argument("--to", dest="to_hour", required=True)
    c = sub.add_parser("compact", help="write a deduplicated, date-partitioned telemetry version")
    c.add_argument("--root", required=True)
    c.add_argument("--out", required=True)
    a = sub.add_parser("backfill-alerts", help="resumable alert history in event-id ranges")
    a.add_argument("--root", required=True)
    a.add_argument("--out", required=True)
    a.add_argument("--chunk", type=int, default=1_000_000)
    i = sub.add_parser("ingest", help="take new inbox messages once and append them to telemetry")
    i.add_argument("--root", required=True)
    i.add_argument("--messages", required=True, help="record of the messages taken and rejected")
    w = sub.add_parser("ingest-and-summarise", help="new messages into telemetry, their hours into the summary")
    for option in ("--root", "--messages", "--summary", "--log"):
        w.add_argument(option, required=True)
    for name, paths, text in [
            ("monitor", ["--out"], "raise alerts as telemetry arrives"),
            ("live-status", ["--out"], "keep each machine's latest state"),
            ("maintain", ["--summary", "--log"], "keep the hourly summary current"),
            ("live-ingest", ["--messages"], "append inbox messages as they arrive"),
            ("inbox-alerts", ["--messages", "--out"], "append inbox messages and raise alerts on them"),
            ("silence-alerts", ["--out"], "raise an alert when a machine stops sending")]:
        live = sub.add_parser(name, help=text)
        for option in ["--root", *paths, "--checkpoint"]:
            live.add_argument(option, required=True)
        live.add_argument("--once", action="store_true", help="stop when all stored files are handled")
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = build_session(app_name=f"linewatch-{args.job}")
    if args.job in ("refresh", "backfill-hours"):
        from linewatch.plans import mart
        if args.job == "refresh":
            outcome = mart.refresh_all(spark, args.root, args.summary, args.log)
        else:
            outcome = mart.refresh_range(spark, args.root, args.summary, args.log,
                                         args.from_hour, args.to_hour)
        print(f"{outcome.status}: {outcome.rows_processed} rows"
              + (f" ({outcome.error})" if outcome.error else ""))
        return 0 if outcome.status == "SUCCESS" else 1
    if args.job == "compact":
        from linewatch.plans import maintenance
        from linewatch.sources import tables
        print(maintenance.compact_telemetry(spark, tables.telemetry(spark, args.root), args.out))
        return 0
    if args.job == "backfill-alerts":
        from linewatch.operators import events
        from linewatch.plans import backfill
        from linewatch.sources import tables
        joined = events.enrich(tables.telemetry(spark, args.root), tables.reasons(spark, args.root))
        backfill.backfill_alerts(spark, joined, args.out, args.chunk)
        return 0
    if args.job == "ingest":
        from linewatch.plans import ingest
        from linewatch.sources import tables
        taken = ingest.ingest_inbox(spark, tables.inbox(spark, args.root), tables.reasons(spark, args.root),
                                    tables.table_path(args.root, "machine_telemetry"), args.messages)
        print(f"{taken.count()} rows appended")
        return 0
    if args.job == "ingest-and-summarise":
        from linewatch.plans import ingest
        from linewatch.sources import tables
        hours = ingest.ingest_and_summarise(
            spark, tables.inbox(spark, args.root), tables.reasons(spark, args.root),
            tables.standards(spark, args.root), tables.table_path(args.root, "machine_telemetry"),
            args.messages, args.summary, args.log)
        print(f"{hours.count()} machine-hours brought up to date")
        return 0
    _start_live(spark, args).awaitTermination()
    return 0


def _start_live(spark, args):
    """The streaming query of a live job; its errors end the program."""
    from linewatch.sources import tables
    from linewatch.streaming import feeds, ingest, io, maintenance, monitor, trouble
    telemetry, reasons = io.table_glob(args.root, "machine_telemetry"), tables.reasons(spark, args.root)
    if args.job == "monitor":
        return monitor.start_monitor(spark, telemetry, reasons, args.out, args.checkpoint,
                                     available_now=args.once)
    if args.job == "live-status":
        return feeds.start_live_status(spark, telemetry, reasons, args.out, args.checkpoint,
                                       available_now=args.once)
    if args.job == "maintain":
        return maintenance.start_maintenance(
            spark, telemetry, reasons, tables.standards(spark, args.root), args.summary, args.log,
            args.checkpoint, available_now=args.once)
    if args.job == "silence-alerts":
        return trouble.start_silence_alerts(spark, telemetry, args.out, args.checkpoint, available_now=args.once)
    if args.job == "inbox-alerts":
        return trouble.start_inbox_alerts(
            spark, io.table_glob(args.root, "telemetry_inbox"), reasons,
            tables.table_path(args.root, "machine_telemetry"), args.messages, args.out, args.checkpoint,
            available_now=args.once)
    return ingest.start_ingest(
        spark, io.table_glob(args.root, "telemetry_inbox"), reasons,
        tables.table_path(args.root, "machine_telemetry"), args.messages, args.checkpoint,
        available_now=args.once)


if __name__ == "__main__":
    sys.exit(main())
