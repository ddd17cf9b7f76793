"""The command line: run any job, manage collections, look at a table, or ask a single question.

Job options are derived from each job's signature, so the two stay in sync. ``@file`` expands to the
arguments in that file, one per line, which keeps credentials out of the process list.
"""

import argparse
import inspect
import json
import pkgutil
import sys
import typing
from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import UTC, datetime
from pathlib import Path
from types import NoneType, UnionType

from pyspark.sql import SparkSession

from rowlore import shop
from rowlore.functions.scoring import METRICS
from rowlore.models.base import Embedder, LanguageModel
from rowlore.models.configured import model_from_spec
from rowlore.operators.answers import generate
from rowlore.operators.collection import CollectionError, Settings
from rowlore.operators.constraints import TableConstraints
from rowlore.operators.export import Writer
from rowlore.operators.vector_store import VectorStore
from rowlore.plans import JOBS
from rowlore.plans.answers import SAMPLING_PARAMS, build_prompts
from rowlore.plans.corpus import corpus_name, open_store
from rowlore.plans.registry import Job
from rowlore.plans.search import DEFAULT_K, create_question_df
from rowlore.session import start_session, tune_session
from rowlore.sources.brokers import KafkaSource, Offsets
from rowlore.sources.database import Database
from rowlore.sources.files import Folder, scratch_scope
from rowlore.sources.inputs import Inputs
from rowlore.sources.output import OutputTable
from rowlore.sources.reports import is_report, read_report

_SAMPLING_HELP = (
    "a sampling setting for --model, with a JSON value, such as temperature=0.2"
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    arguments = _build_parser().parse_args(argv)
    spark = start_session(arguments.master, dict(arguments.conf))
    tune_session(spark)
    try:
        with scratch_scope():
            return arguments.command(spark, arguments) or 0
    except CollectionError as error:
        print(error, file=sys.stderr)
        return 1


def _run_job(spark: SparkSession, arguments: argparse.Namespace) -> None:
    kwargs = {
        name: value
        for name in _get_job_options(arguments.job)
        if (value := getattr(arguments, name)) is not None
    }
    broker_options = dict(arguments.broker_option)
    topic_prefix = kwargs.get("topic_prefix", shop.TOPIC_PREFIX)
    if "send_to" in kwargs:
        kwargs["send_to"] = replace(kwargs["send_to"], options=broker_options)
    if "model" in kwargs:
        kwargs["model"] = _apply_sampling_settings(kwargs["model"], arguments)
    kafka_source = KafkaSource(
        arguments.brokers,
        topic_prefix,
        arguments.broker_partitions,
        options=broker_options,
    )
    inputs = Inputs(
        arguments.data,
        database=arguments.jdbc_url
        and Database(arguments.jdbc_url, options=dict(arguments.jdbc_option)),
        brokers=arguments.brokers and kafka_source,
        registry_url=arguments.registry_url,
    )
    result_df = arguments.job(spark, inputs, **kwargs)
    if arguments.result:
        result_df.write.parquet(arguments.result)
    else:
        result_df.show(arguments.show, truncate=100)


def _apply_sampling_settings(
    model: LanguageModel, arguments: argparse.Namespace
) -> LanguageModel:
    """Return a copy of the model with merged sampling settings. Precedence: command line, model, defaults."""
    overrides = {name: json.loads(value) for name, value in arguments.sampling}
    return replace(model, sampling={**SAMPLING_PARAMS, **model.sampling, **overrides})


def _open_store(spark: SparkSession, arguments: argparse.Namespace) -> VectorStore:
    return open_store(Folder(spark, arguments.out))


def _list_collections(spark: SparkSession, arguments: argparse.Namespace) -> None:
    for entry in (
        _open_store(spark, arguments)
        .catalog()
        .orderBy("collection_name")
        .toLocalIterator()
    ):
        print(
            entry.collection_name, entry.dim, entry.metric, entry.model or "-", sep="\t"
        )


def _create_collection(spark: SparkSession, arguments: argparse.Namespace) -> None:
    _open_store(spark, arguments).create(
        Settings(arguments.name, arguments.size, arguments.metric, arguments.model_name)
    )
    print(f"Created {arguments.name}.")


def _compact_collection(spark: SparkSession, arguments: argparse.Namespace) -> None:
    collection = _open_store(spark, arguments).open(arguments.name)
    collection.compact()
    _print_outcome(f"Compacted {arguments.name}.", collection.table.purge())


def _drop_collection(spark: SparkSession, arguments: argparse.Namespace) -> None:
    drop_result = _open_store(spark, arguments).drop(arguments.name)
    if not drop_result.existed:
        raise CollectionError(f"There is no collection {arguments.name!r}.")
    _print_outcome(f"Dropped {arguments.name}.", drop_result.left_on_disk)


def _print_outcome(message: str, unused_folders: Sequence[str]) -> None:
    print(message, *(f"No longer in use: {path}" for path in unused_folders), sep="\n")


def _show_table(spark: SparkSession, arguments: argparse.Namespace) -> int:
    folder = Folder(spark, arguments.path)
    if not is_report(folder) and not OutputTable(folder).exists:
        print(f"There is no table at {arguments.path}.", file=sys.stderr)
        return 1
    df = read_report(folder) if is_report(folder) else OutputTable(folder).read()
    df.filter(arguments.where).show(arguments.rows, truncate=100)
    return 0


def _ask(spark: SparkSession, arguments: argparse.Namespace) -> int:
    name = arguments.collection or corpus_name(arguments.embedder)
    collection = (
        _open_store(spark, arguments).open(name).with_embedder(arguments.embedder)
    )
    prompts_df = build_prompts(
        create_question_df(spark, arguments.question), collection, arguments.k
    )
    response = generate(
        prompts_df, _apply_sampling_settings(arguments.model, arguments)
    ).first()
    if response.error:
        print(f"{response.error}: {response.error_detail}", file=sys.stderr)
        return 1
    print(response.answer)
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "rowlore", description=__doc__.splitlines()[0], fromfile_prefix_chars="@"
    )
    parser.add_argument(
        "--master", help="the Spark master, if spark-submit doesn't set it"
    )
    _add_key_value_argument(parser, "--conf", "a Spark setting")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    job_parsers = subparsers.add_parser("run", help="run a job").add_subparsers(
        required=True, metavar="JOB"
    )
    for name, job in JOBS.items():
        description = inspect.getdoc(job).replace("``", "")
        _add_job_arguments(
            job_parsers.add_parser(
                name, help=description.splitlines()[0], description=description
            ),
            job,
        )

    action_parsers = subparsers.add_parser(
        "collections", help="manage collections"
    ).add_subparsers(required=True)

    def add_action(
        name: str, command, help_text: str, *positionals: str
    ) -> argparse.ArgumentParser:
        action_parser = action_parsers.add_parser(name, help=help_text)
        action_parser.set_defaults(command=command)
        for positional in ("out", *positionals):
            action_parser.add_argument(positional)
        return action_parser

    add_action("list", _list_collections, "show an output folder's collections")
    add_action(
        "compact",
        _compact_collection,
        "rewrite a collection with one version per record",
        "name",
    )
    add_action("drop", _drop_collection, "remove a collection", "name")
    create_parser = add_action(
        "create", _create_collection, "create an empty collection", "name"
    )
    create_parser.add_argument(
        "--size", type=int, required=True, help="the number of values in each vector"
    )
    create_parser.add_argument("--metric", choices=METRICS, default="cosine")
    create_parser.add_argument(
        "--model-name",
        help="the embedder that will fill it, if callers don't bring vectors",
    )

    show_parser = subparsers.add_parser(
        "show", help="show rows of an output table, such as a quarantine"
    )
    show_parser.set_defaults(command=_show_table)
    show_parser.add_argument("path")
    show_parser.add_argument(
        "--where", default="true", metavar="CONDITION", help="a condition in Spark SQL"
    )
    show_parser.add_argument("--rows", type=int, default=20)

    ask_parser = subparsers.add_parser(
        "ask", help="answer one question from a filled collection"
    )
    ask_parser.set_defaults(command=_ask)
    ask_parser.add_argument("out")
    ask_parser.add_argument("question")
    ask_parser.add_argument(
        "--collection",
        help="by default the one that rag_answer and the embed jobs fill",
    )
    ask_parser.add_argument("--k", type=int, default=DEFAULT_K)
    ask_parser.add_argument("--embedder", type=model_from_spec, default="hashing:768")
    ask_parser.add_argument("--model", type=model_from_spec, default="extractive")
    _add_key_value_argument(ask_parser, "--sampling", _SAMPLING_HELP)
    return parser


def _add_job_arguments(parser: argparse.ArgumentParser, job: Job) -> None:
    parser.set_defaults(command=_run_job, job=job)
    parser.add_argument("data", help="the folder that holds the input tables")
    for name, parameter in _get_job_options(job).items():
        show_default = isinstance(
            parameter.default, int | float | str | tuple | datetime
        )
        help_text = f"default: {parameter.default}" if show_default else None
        parser.add_argument(
            f"--{name.replace('_', '-')}",
            help=help_text,
            **_get_argparse_kwargs(parameter.annotation),
        )
    if "model" in _get_job_options(job):
        _add_key_value_argument(parser, "--sampling", _SAMPLING_HELP)

    result_group = parser.add_argument_group("the job's result")
    result_group.add_argument(
        "--result",
        metavar="PATH",
        help="write it as a new Parquet table instead of showing it",
    )
    result_group.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="how many rows to show"
    )

    source_group = parser.add_argument_group(
        "live inputs in place of the data folder's tables"
    )
    source_group.add_argument(
        "--jdbc-url", help="the database that holds the shop tables"
    )
    _add_key_value_argument(
        source_group, "--jdbc-option", "a JDBC option, such as the login"
    )
    source_group.add_argument(
        "--brokers", metavar="HOST:PORT", help="the brokers that hold the topics"
    )
    source_group.add_argument(
        "--broker-partitions",
        type=int,
        default=shop.TOPIC_PARTITIONS,
        help="partitions per topic",
    )
    _add_key_value_argument(
        source_group, "--broker-option", "an option for the Kafka connector"
    )
    source_group.add_argument(
        "--registry-url", help="the registry that holds the writer schemas"
    )


def _add_key_value_argument(parser, flag: str, help_text: str) -> None:
    def pair(text: str) -> tuple[str, str]:
        key, value = text.split("=", 1)
        return key, value

    parser.add_argument(
        flag,
        type=pair,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help=help_text,
    )


def _get_job_options(job: Job) -> dict[str, inspect.Parameter]:
    """Return a job's parameters, excluding the leading session and input data."""
    return dict(list(inspect.signature(job).parameters.items())[2:])


def _get_argparse_kwargs(annotation) -> dict:
    """Return the ``add_argument`` keyword arguments for a type annotation."""
    if isinstance(annotation, UnionType):
        (annotation,) = set(typing.get_args(annotation)) - {NoneType}
    if typing.get_origin(annotation) is Sequence:
        return _get_argparse_kwargs(typing.get_args(annotation)[0]) | {"nargs": "+"}
    kwargs_by_type = {
        datetime: {"type": _parse_timestamp, "metavar": "ISO_TIME"},
        Embedder: {"type": model_from_spec, "metavar": "SPEC"},
        LanguageModel: {"type": model_from_spec, "metavar": "SPEC"},
        Writer: {"type": pkgutil.resolve_name, "metavar": "MODULE:FUNCTION"},
        KafkaSource: {"type": KafkaSource, "metavar": "HOST:PORT"},
        Offsets: {"type": json.loads, "metavar": "JSON"},
        Mapping[str, TableConstraints]: {"type": _load_rules, "metavar": "JSON_FILE"},
    }
    return kwargs_by_type.get(annotation, {"type": annotation})


def _parse_timestamp(text: str) -> datetime:
    """Parse an ISO timestamp or ``now``, defaulting to UTC if no offset is given."""
    timestamp = datetime.now(UTC) if text == "now" else datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _load_rules(path: str) -> dict[str, TableConstraints]:
    return {
        table: TableConstraints(**rules)
        for table, rules in json.loads(Path(path).read_text()).items()
    }
