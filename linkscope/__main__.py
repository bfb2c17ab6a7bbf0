"""Command line: run a named job over a folder of tables, or an indexed search.

    python -m linkscope jobs
    python -m linkscope run TABLES_DIR JOB [NAME=VALUE ...] [--out FOLDER] [--show N]
    python -m linkscope search-files INPUT OUTPUT KEYWORD
    python -m linkscope search TABLES_DIR [--index FOLDER] -k KEYWORD (data | SHARD...)

``run`` writes the job's rows as Parquet to ``--out`` (or shows the first rows); its
NAME=VALUE arguments are parameters of the job, such as ``keyword=Spark`` or ``shards=[0,3]``;
``search-files`` writes the urls of all matches in a folder of shard files as text;
``search`` indexes missing shards first, prints the hits and the shards without one.
"""

from __future__ import annotations

import argparse
import inspect
import json
import sys
from collections.abc import Callable, Sequence
from typing import Any

from linkscope.jobs import JOBS
from linkscope.plans.search import search_shard_files
from linkscope.session import build_session


def job_parameters(job: Callable, given: Sequence[str]) -> dict[str, Any]:
    """``NAME=VALUE`` arguments as parameters of a job: text as it stands, other values as JSON."""
    known = list(inspect.signature(job).parameters.values())[2:]
    kinds = {p.name: str(p.annotation) for p in known}
    found = {}
    for argument in given:
        name, is_set, value = argument.partition("=")
        if not is_set or name not in kinds:
            raise ValueError(f"not a parameter of the job: {argument!r} (it has {', '.join(kinds) or 'none'})")
        found[name] = value if kinds[name].startswith("str") else json.loads(value)
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="linkscope")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("jobs", help="list the job names")
    run = sub.add_parser("run", help="run a job over a folder of tables")
    run.add_argument("tables_dir")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("parameters", nargs="*", metavar="NAME=VALUE")
    run.add_argument("--out", help="write the result as Parquet here")
    run.add_argument("--show", type=int, default=20, help="rows to print without --out")
    run.add_argument("--master", default=None)
    search = sub.add_parser("search", help="indexed keyword search")
    search.add_argument("tables_dir")
    search.add_argument("--index", default=None, help="index folder to reuse (default: "
                        "a folder below the checkpoint folder)")
    search.add_argument("--master", default=None)
    search.add_argument("args", nargs=argparse.REMAINDER)
    files = sub.add_parser("search-files", help="search a folder of shard files")
    for name in ("input", "output", "keyword"):
        files.add_argument(name)
    files.add_argument("--master", default=None)
    opts = parser.parse_args(argv)

    if opts.command == "jobs":
        print("\n".join(sorted(JOBS)))
        return 0
    if opts.command == "run":
        try:
            parameters = job_parameters(JOBS[opts.job], opts.parameters)
        except ValueError as err:
            parser.error(str(err))
    spark = build_session(opts.master)
    if opts.command == "search-files":
        search_shard_files(spark, opts.input, opts.output, opts.keyword)
        return 0
    if opts.command == "run":
        df = JOBS[opts.job](spark, opts.tables_dir, **parameters)
        if opts.out:
            df.write.mode("errorifexists").parquet(opts.out)
        else:
            df.show(opts.show, truncate=False)
        return 0
    from linkscope.plans.index import (
        _index_all,
        parse_search_arguments,
        search_index,
    )
    try:
        parsed = parse_search_arguments(opts.args)
    except ValueError as err:
        print(f"search: {err}", file=sys.stderr)
        return 2
    if parsed is None:
        print("usage: search TABLES_DIR -k KEYWORD (data | SHARD...)", file=sys.stderr)
        return 2
    keyword, shards = parsed
    index_dir = _index_all(spark, opts.tables_dir, opts.index, shards)
    hits, misses = search_index(spark, index_dir, keyword, shards)
    for row in hits.toLocalIterator():
        print(f"{row.request_pos}\t{row.shard}\t{row.doc_id}\t{row.url}")
    for row in misses.collect():
        print(f"no match in shard {row.shard}", file=sys.stderr)
    return 0


if __name__ == "__main__":
    sys.exit(main())
