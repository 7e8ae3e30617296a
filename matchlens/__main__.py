"""Command line: run one job over a folder of stored tables.

    python -m matchlens list
    python -m matchlens run team_phase_win_rate /data/league --show 20
    python -m matchlens run hero_ban_frequency /data/league --out /data/out/bans --format parquet
"""

from __future__ import annotations

import argparse
import inspect

from matchlens.plans import jobs


def job_names() -> list[str]:
    return sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
                  if fn.__module__ == jobs.__name__ and not name.startswith("_"))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="matchlens")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job", choices=job_names())
    run.add_argument("base", help="folder holding the stored tables")
    run.add_argument("--master", default=None)
    run.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    run.add_argument("--out", default=None, help="write the result here instead of printing")
    run.add_argument("--format", default="parquet")
    args = parser.parse_args(argv)
    if args.command == "list":
        print("\n".join(job_names()))
        return
    from matchlens.session import build_session

    spark = build_session(args.master)
    result = getattr(jobs, args.job)(spark, args.base)
    if args.out:
        result.write.format(args.format).save(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
