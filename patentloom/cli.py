"""The command line."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from pathlib import Path

from patentloom.functions.terms import STOP_WORDS, english_stop_words
from patentloom.operators.analytics.dashboard import all_panels
from patentloom.operators.text import keywords
from patentloom.operators.text.corpus import text_corpus
from patentloom.operators.text.tfidf import DEFAULT_OPTIONS, Tfidf, TfidfOptions
from patentloom.plans import load, refresh
from patentloom.plans.clean import clean_and_stage
from patentloom.plans.refresh import Workspace
from patentloom.plans.statements import run_statements
from patentloom.queries import all_queries
from patentloom.session import build_session
from patentloom.settings import (
    REAL_DATA_SETTINGS,
    DEFAULT_SETTINGS,
    DEFAULT_WINDOW,
    Settings,
    YearWindow,
)
from patentloom.sources.inbox import list_deliveries
from patentloom.sources.staging import read_staged
from patentloom.streaming.ingest import watch_folder

Arguments = argparse.Namespace


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the command that they name."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("patentloom").setLevel(logging.INFO)
    arguments.run(arguments)


def _refresh(arguments: Arguments) -> None:
    """Land, clean, load and report in one go."""
    workspace = _build_workspace(arguments)
    deliveries = list_deliveries(workspace.spark, arguments.inbox)
    refresh.refresh_from_archives(workspace, deliveries, _build_settings(arguments))


def _land(arguments: Arguments) -> None:
    """Land the files of a folder that are new or have been replaced."""
    workspace = _build_workspace(arguments)
    if arguments.watch:
        watch_folder(arguments.inbox, workspace.landing).start(
            arguments.watch
        ).awaitTermination()
    else:
        workspace.landing.land(list_deliveries(workspace.spark, arguments.inbox))
        workspace.landing.feed_totals().orderBy("feed").show(truncate=False)


def _clean(arguments: Arguments) -> None:
    """Turn the landed feeds into staged CSV tables."""
    workspace = _build_workspace(arguments)
    settings = _build_settings(arguments)
    clean_and_stage(
        workspace.spark, workspace.landing.feed, workspace.staging_dir, settings
    )


def _load(arguments: Arguments) -> None:
    """Replace the warehouse with the staged tables."""
    workspace = _build_workspace(arguments)
    staged = read_staged(workspace.spark, arguments.staged or workspace.staging_dir)
    _LOAD_MODES[arguments.mode](staged, workspace.warehouse)


def _merge(arguments: Arguments) -> None:
    """Merge the release that was landed in another workspace, and publish the reports."""
    workspace = _build_workspace(arguments)
    release = Workspace(workspace.spark, arguments.release).landing
    settings = replace(REAL_DATA_SETTINGS, window=YearWindow(*arguments.years))
    refresh.merge_from_feeds(workspace, release.feed, settings)


def _report(arguments: Arguments) -> None:
    """Write the CSV reports, the JSON summary and the chart series."""
    refresh.publish_reports(_build_workspace(arguments))


def _sql(arguments: Arguments) -> None:
    """Run SQL files, or the nine standard statements, against the warehouse."""
    statements = {
        file.stem: file.read_text("utf-8") for file in arguments.files
    } or None
    tables = _build_workspace(arguments).warehouse.tables()
    for name, result in run_statements(tables, statements).items():
        print(name)
        result.show(arguments.rows, truncate=False)


def _dashboard(arguments: Arguments) -> None:
    """Print the panels of one dashboard request as JSON lines."""
    tables = _build_workspace(arguments).warehouse.tables()
    window = YearWindow(*arguments.years) if arguments.years else None
    panels = all_panels(tables, window, arguments.top, arguments.country)
    for entry in panels.selectExpr("to_json(struct(*))").collect():
        print(entry[0])


def _keywords(arguments: Arguments) -> None:
    """Show the strongest terms of the warehouse's patents, or of one of them."""
    corpus = text_corpus(_build_workspace(arguments).warehouse.tables().patents)
    stop_words = english_stop_words() if arguments.english_stop_words else STOP_WORDS
    model = Tfidf(
        corpus, TfidfOptions(max_terms=arguments.vocabulary, stop_words=stop_words)
    )
    if arguments.patent:
        terms = keywords.top_document_terms(model, arguments.top, arguments.patent)
    else:
        terms = keywords.top_corpus_terms(model, arguments.top)
    terms.show(arguments.top, truncate=False)


def _query(arguments: Arguments) -> None:
    """Run a ready-made query on a folder of Parquet tables."""
    query = all_queries()[arguments.name]
    options = {"output_dir": arguments.output_dir} if arguments.output_dir else {}
    if not options.keys() <= inspect.signature(query).parameters.keys():
        raise SystemExit(
            f"{arguments.name} writes nothing of its own; use --save for its result"
        )
    result = query(build_session(), arguments.data_dir, **options)
    if arguments.save:
        result.write.parquet(arguments.save)
    else:
        result.show(arguments.rows, truncate=60)


def _list(_: Arguments) -> None:
    """List the ready-made queries."""
    for name, query in sorted(all_queries().items()):
        print(f"{name:30} {inspect.getdoc(query).splitlines()[0]}")


_LOAD_MODES = {
    "strict": load.load_strictly,
    "quarantine": load.load_with_quarantine,
    "if-stale": load.self_heal,
}


def _build_workspace(arguments: Arguments) -> Workspace:
    return Workspace(build_session(), arguments.workspace)


def _build_settings(arguments: Arguments) -> Settings:
    return Settings(
        window=YearWindow(*arguments.years),
        max_patents=arguments.max_patents or None,
        real_inventors=arguments.real_inventors,
        real_companies=arguments.real_companies,
        classifications=not arguments.no_classes,
        synthetic_inventors=arguments.inventors,
        synthetic_companies=arguments.companies,
        seed=arguments.seed,
    )


def _add_years_argument(parser: argparse.ArgumentParser) -> None:
    years = (DEFAULT_WINDOW.first, DEFAULT_WINDOW.last)
    parser.add_argument(
        "--years", nargs=2, type=int, default=years, metavar=("FIRST", "LAST")
    )


def _add_settings_arguments(parser: argparse.ArgumentParser) -> None:
    add = parser.add_argument
    defaults = DEFAULT_SETTINGS
    _add_years_argument(parser)
    add(
        "--max-patents",
        type=int,
        help="sample down to this many, with an equal quota per year",
    )
    add("--real-inventors", action="store_true", help="read inventors from their feeds")
    add("--real-companies", action="store_true", help="read companies from their feeds")
    add("--no-classes", action="store_true", help="skip the technology classes")
    add(
        "--inventors",
        type=int,
        default=defaults.synthetic_inventors,
        help="stand-ins to make",
    )
    add(
        "--companies",
        type=int,
        default=defaults.synthetic_companies,
        help="stand-ins to make",
    )
    add("--seed", type=int, default=defaults.seed)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="patentloom", description="Patent analytics on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable[[Arguments], None], *paths: str
    ) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            run.__name__.lstrip("_"), help=run.__doc__, description=run.__doc__
        )
        sub.set_defaults(run=run)
        for path in paths:
            sub.add_argument(path)
        return sub

    _add_settings_arguments(command(_refresh, "inbox", "workspace"))

    sub = command(_land, "inbox", "workspace")
    sub.add_argument(
        "--watch", metavar="INTERVAL", help="keep running, as in '5 minutes'"
    )

    _add_settings_arguments(command(_clean, "workspace"))

    sub = command(_load, "workspace")
    sub.add_argument("--mode", choices=_LOAD_MODES, default="strict")
    sub.add_argument(
        "--staged", help="a folder of clean_<table>.csv files to load instead"
    )

    _add_years_argument(command(_merge, "release", "workspace"))

    command(_report, "workspace")

    sub = command(_sql, "workspace")
    sub.add_argument("files", nargs="*", type=Path, help="files of one statement each")
    sub.add_argument("--rows", type=int, default=50, help="rows to show of each result")

    sub = command(_dashboard, "workspace")
    sub.add_argument("--years", nargs=2, type=int, metavar=("FIRST", "LAST"))
    sub.add_argument("--top", type=int, default=10)
    sub.add_argument("--country")

    sub = command(_keywords, "workspace")
    sub.add_argument("--patent", help="the id of one patent")
    sub.add_argument("--vocabulary", type=int, default=DEFAULT_OPTIONS.max_terms)
    sub.add_argument("--top", type=int, default=20)
    sub.add_argument(
        "--english-stop-words", action="store_true", help="use the long stop list"
    )

    sub = command(_query)
    sub.add_argument("name", choices=sorted(all_queries()), metavar="name")
    sub.add_argument("data_dir")
    sub.add_argument("--output-dir", help="where a query that writes keeps its output")
    sub.add_argument("--save", help="write the whole result to this new Parquet folder")
    sub.add_argument("--rows", type=int, default=20, help="rows to show")

    command(_list)
    return parser
