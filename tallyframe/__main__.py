"""Command-line runs of the classic file-to-file jobs.

    python -m tallyframe word-count IN... OUT
    python -m tallyframe word-count-alnum IN... OUT       (WORD,count) lines
    python -m tallyframe word-count-alpha IN... OUT
    python -m tallyframe inverted-index --stop-list FILE IN... OUT
    python -m tallyframe sales-totals IN... OUT
    python -m tallyframe event-counts --start '<Event xmlns=' --end '</Event>' --element EventID IN... OUT
    python -m tallyframe users-by-regyear --schema user.avsc IN... OUT
    python -m tallyframe import-users --url JDBC_URL --table USERS --years 2011 2012 OUT

Text outputs are unquoted ``key<TAB>value`` lines ordered by key bytes
(``--single-file`` writes one part file).  Counters are printed as JSON.
"""

from __future__ import annotations

import argparse
import json
import sys

from tallyframe.session import build_session


def _counters(df) -> None:
    print(json.dumps(df.collect()[0].asDict()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tallyframe")
    parser.add_argument("job")
    parser.add_argument("paths", nargs="+", help="inputs, then the output folder")
    parser.add_argument("--stop-list")
    parser.add_argument("--start", help="literal start tag, e.g. '<Event xmlns='")
    parser.add_argument("--end", help="literal end tag, e.g. '</Event>'")
    parser.add_argument("--element", default="EventID")
    parser.add_argument("--schema")
    parser.add_argument("--url")
    parser.add_argument("--table", default="USERS")
    parser.add_argument("--years", nargs="*", type=int, default=[2011, 2012])
    parser.add_argument("--partitions", type=int, default=8)
    parser.add_argument("--single-file", action="store_true")
    parser.add_argument("--master")
    args = parser.parse_args(argv)
    spark = build_session("tallyframe-" + args.job, args.master)
    *inputs, out = args.paths
    one = args.single_file

    from tallyframe.plans import events, sales, text, users
    from tallyframe.sources import files
    if args.job == "word-count":
        text.write_word_counts(text.word_count(files.scan_lines(spark, inputs)), out, one)
    elif args.job in ("word-count-alnum", "word-count-alpha"):
        fn = text.word_count_alnum if args.job.endswith("alnum") else text.word_count_alpha
        text.write_word_tuples(fn(files.scan_lines(spark, inputs)), out)
    elif args.job == "inverted-index":
        lines = files.scan_lines_with_file(spark, inputs).withColumnRenamed("file", "path")
        stops = files.scan_word_list(spark, args.stop_list)
        text.write_inverted_index(text.inverted_index(lines, stops), out, one)
        _counters(text.index_token_counts(lines, stops))
    elif args.job == "sales-totals":
        ledger = files.scan_lines(spark, inputs)
        sales.write_sales_totals(sales.sales_totals(ledger), out, one)
        _counters(sales.sales_reject_counts(ledger))
    elif args.job == "event-counts":
        if not args.start or not args.end:
            parser.error("event-counts needs --start and --end tags")
        records = files.scan_tagged_records(spark, inputs, args.start, args.end)
        events.write_event_counts(events.event_counts(records, args.element), out, one)
        _counters(events.event_stats(records, args.element))
    elif args.job == "users-by-regyear":
        rows = users.users_from_avro(spark, inputs, args.schema)
        users.write_users_by_regyear(rows, out, one)
    elif args.job == "import-users":
        db = users.read_users_database(spark, args.url, args.table, args.partitions)
        users.import_users_by_year(db, args.years, out)
    else:
        parser.error(f"unknown job {args.job}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
