"""Command-line interface: `python -m newsloom <command>`, or `spark-submit newsloom/__main__.py <command>`."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import textwrap
from collections.abc import Callable, Sequence
from contextlib import nullcontext
from operator import attrgetter
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from newsloom.jobs import ingest, learn, maintain, recover, train
from newsloom.jobs.stages import STAGE_INPUTS, Locations, run_stages
from newsloom.jobs.workers import run_worker
from newsloom.operators import gazetteer, terms, tone
from newsloom.operators.name_tagger import NameTagger
from newsloom.operators.phrases import PhraseIndex
from newsloom.operators.tone import ToneModel
from newsloom.operators.word2vec import SkipGramConfig
from newsloom.plans.catalog import catalog
from newsloom.session import build_session
from newsloom.site_profile import DEFAULT_SITE, SiteProfile
from newsloom.sources import corpus, json_export, models
from newsloom.sources.batches import get_published_path
from newsloom.sources.scratch import SizedFrame, keeping_outputs
from newsloom.sources.store import NewsStore
from newsloom.sources.tables import read_table
from newsloom.sources.word_index import WordIndex
from newsloom.streaming.base import POLL_SECONDS, StreamJob
from newsloom.streaming.entity_streams import (
    EpisodeStream,
    NegativeToneAlertStream,
    WindowStream,
)
from newsloom.streaming.link_streams import (
    FetchLagStream,
    NewLinksStream,
    UrlIndexStream,
)
from newsloom.streaming.store_streams import (
    EditStream,
    ExtractStream,
    IngestStream,
    MonitorStream,
    ScoreStream,
)
from newsloom.streaming.term_streams import DocFrequencyStream
from newsloom.streaming.vector_streams import WordIndexStream

LOCATION_HELP = {
    "store": "root folder of the news store",
    "listings": "Parquet polls of listing pages",
    "pages": "Parquet fetches of article pages",
    "news": "Parquet articles",
    "sentences": "Parquet person and place sentences",
    "gazetteer": "Parquet or CSV dictionary of kind, entity and phrase",
    "edits": "the dictionary rows added or removed since the last run; spares the other articles",
    "stop_words": "Parquet or CSV list of stop words",
    "examples": "Parquet texts with tone labels",
    "tone_model": "folder of the published tone model",
    "name_tagger": "folder of the published name tagger, with which extraction finds names of any shape",
    "word_vectors": "Parquet words with their vectors",
    "models": "folder of the published models",
    "index": "folder of the url or word index",
    "layouts": "folder of the published layouts",
    "keep": "folder in which the models, lists and stores that the query saves outlive the run",
    "mentions": "folder of the mention archive",
    "state": "folder for the stream's checkpoint and result tables",
    "output": "folder to write to",
}


class CommandContext:
    """The Spark session and parsed arguments, with helpers for loading a command's inputs."""

    def __init__(self, spark: SparkSession, args: argparse.Namespace) -> None:
        self.spark = spark
        self.args = args

    def store(self) -> NewsStore:
        return NewsStore(self.spark, self.args.store)

    def table(self, arg_name: str, table_name: str) -> DataFrame:
        return read_table(
            self.spark, getattr(self.args, arg_name), table_name, spread=True
        )

    def site(self) -> SiteProfile:
        path = self.args.site
        return (
            SiteProfile.from_settings(
                json.loads(Path(path).read_text(encoding="utf-8"))
            )
            if path
            else DEFAULT_SITE
        )

    def dictionary(self) -> PhraseIndex:
        return gazetteer.build_index(
            read_table(self.spark, self.args.gazetteer, "gazetteer")
        )

    def stop_list(self) -> SizedFrame:
        if self.args.stop_words is None:
            return terms.stop_list(terms.default_stop_words(self.spark))
        return terms.stop_list(
            read_table(self.spark, self.args.stop_words, "stop_words")
        )

    def tone_model(self) -> ToneModel:
        return models.load_tone_model(
            self.spark, get_published_path(self.spark, self.args.tone_model)
        )

    def name_tagger(self) -> NameTagger | None:
        path = self.args.name_tagger
        return (
            models.load_name_tagger(self.spark, get_published_path(self.spark, path))
            if path
            else None
        )

    def locations(self) -> Locations:
        args = self.args
        return Locations(
            args.store,
            args.listings,
            args.pages,
            args.gazetteer,
            args.tone_model,
            args.name_tagger,
        )


def import_tables(call: CommandContext) -> None:
    """Initialize a store from existing articles and sentences."""
    if call.args.news:
        call.store().import_news(call.table("news", "news"))
    if call.args.sentences:
        call.store().import_sentences(call.table("sentences", "mention_sentences"))


def run(call: CommandContext) -> None:
    """Ingest, extract and score once; or run only the stages named with --stage."""
    run_stages(
        call.spark,
        call.locations(),
        call.args.stage or tuple(STAGE_INPUTS),
        call.site(),
    )


def work(call: CommandContext) -> None:
    """Run one stage in a loop, concurrently with any other workers on the store, until no stage has pending work."""
    args = call.args
    run_worker(
        call.spark,
        call.locations(),
        args.stage,
        call.site(),
        patience_seconds=args.patience_seconds,
    )


def upsert(call: CommandContext) -> None:
    """Upsert the latest valid fetch of each article into the store."""
    ingest.upsert_latest(
        call.store(), call.table("pages", "article_pages"), call.site()
    )


def correct(call: CommandContext) -> None:
    """Apply article edits: retract the old sentences, then extract and score the new ones."""
    pages_df = call.table("pages", "article_pages")
    tagger = call.name_tagger()
    maintain.apply_corrections(
        call.store(),
        pages_df,
        call.dictionary(),
        call.tone_model(),
        call.site(),
        tagger,
    )


def repair(call: CommandContext) -> None:
    """Quarantine orphaned, incomplete and duplicate sentences."""
    maintain.repair_sentences(call.store())


def compact(call: CommandContext) -> None:
    """Compact the store into fewer files and print the superseded directories."""
    maintain.compact_store(call.store())
    print(*call.store().superseded(), sep="\n")


def backfill(call: CommandContext) -> None:
    """Backfill the mention archive to match the current gazetteer."""
    edits = (
        gazetteer.build_index(call.table("edits", "gazetteer"))
        if call.args.edits
        else None
    )
    change_log = maintain.MentionChangeLog(call.spark, call.args.mentions)
    change_log.update(call.store().articles.read(), call.dictionary(), edits).groupBy(
        "change", "kind"
    ).count().show()


def train_tone(call: CommandContext) -> None:
    """Fit a tone model on labelled texts and publish it."""
    examples_df = call.table("examples", "tone_examples")
    print(
        train.train_tone_model(
            examples_df,
            call.args.tone_model,
            tone.FEATURE_EXTRACTORS[call.args.features],
        )
    )


def train_names(call: CommandContext) -> None:
    """Train a name tagger on gazetteer matches in the stored articles and publish it."""
    print(
        train.train_name_tagger(
            call.store().articles.read(), call.dictionary(), call.args.name_tagger
        )
    )


def refresh_models(call: CommandContext) -> None:
    """Refit term weights and word vectors on the store, and publish them with each article's features."""
    args = call.args
    config = SkipGramConfig(
        dimensions=args.dimensions, min_count=args.min_count, seed=args.seed
    )
    news_df = call.store().articles.read()
    print(
        train.refresh_models(
            news_df,
            call.stop_list(),
            args.models,
            config,
            args.probe_word,
            args.incremental,
        )
    )


def train_vectors(call: CommandContext) -> None:
    """Train word vectors on all stored articles and publish them."""
    args = call.args
    config = SkipGramConfig(
        dimensions=args.dimensions, min_count=args.min_count, seed=args.seed
    )
    print(train.train_word_vectors(call.store().articles.read(), args.models, config))


def update_vectors(call: CommandContext) -> None:
    """Incrementally train the published word vectors on new articles in the store."""
    config = SkipGramConfig(min_count=call.args.min_count, seed=call.args.seed)
    print(
        train.update_word_vectors(
            call.store().articles.read(), call.args.models, config
        )
    )


def nearest(call: CommandContext) -> None:
    """Look up the nearest neighbors of the given words in a word index."""
    queries_df = call.spark.createDataFrame(zip(call.args.words), "query string")
    neighbors_df = WordIndex(call.spark, call.args.index).nearest(
        queries_df, call.args.neighbors
    )
    neighbors_df.orderBy("query", "rank").show(
        len(call.args.words) * call.args.neighbors, truncate=False
    )


def learn_layouts(call: CommandContext) -> None:
    """Infer each host's page layout (title, body, date and comment counter) from fetched pages."""
    recover.learn_layouts(
        call.table("pages", "article_pages"), call.args.layouts, call.site()
    )


def recover_articles(call: CommandContext) -> None:
    """Parse fetched pages using the learned layouts, writing incomplete articles separately."""
    recover.recover_articles(
        call.table("pages", "article_pages"),
        call.args.layouts,
        call.args.output,
        call.site(),
    )
    print(get_published_path(call.spark, call.args.output))


def publish_models(call: CommandContext) -> None:
    """Fit topics, clusters and the comment model on the analyzed articles, and publish them together."""
    news_df = call.store().news().where("is_analyzed")
    vectors_df = call.table("word_vectors", "imported_vectors")
    print(
        learn.publish_article_models(
            news_df, call.stop_list(), vectors_df, call.args.models
        )
    )


def apply_models(call: CommandContext) -> None:
    """Predict the topic, cluster and comment count of every stored article using the published models."""
    learn.apply_article_models(
        call.store().articles.read(), call.args.models, call.args.output
    )
    print(get_published_path(call.spark, call.args.output))


def export(call: CommandContext) -> None:
    """Export the store as monthly JSON lines, as a text corpus, or as the Parquet tables that queries read."""
    store, output = call.store(), call.args.output
    if call.args.format == "json":
        json_export.export_news(store.news(), output)
    elif call.args.format == "corpus":
        corpus.export_corpus(store.articles.read(), output)
    else:
        store.news().write.parquet(f"{output}/news.parquet")
        store.sentences().write.parquet(f"{output}/mention_sentences.parquet")


def query(call: CommandContext) -> None:
    """Run a predefined query on a directory of tables, and show or save its result."""
    with (
        keeping_outputs(call.spark, call.args.keep) if call.args.keep else nullcontext()
    ):
        result_df = catalog()[call.args.name](call.spark, call.args.tables)
    if call.args.output:
        result_df.write.parquet(call.args.output)
    else:
        result_df.show(truncate=60)


def stream(call: CommandContext) -> None:
    """Run a streaming job over new Parquet files in a directory or new batches in the store."""
    args = call.args
    job = args.make_job(call)
    job.free_after_seconds = args.free_after_seconds
    poll_seconds = None if args.drain else args.poll_seconds
    if args.inbox:
        streaming_query = job.start(
            *args.inbox, poll_seconds=poll_seconds, files_per_batch=args.files_per_batch
        )
    else:
        streaming_query = job.follow(
            STREAMABLE_TABLES[job.inputs](NewsStore(call.spark, args.follow)),
            poll_seconds,
        )
    streaming_query.awaitTermination()


STREAMABLE_TABLES = {
    ("news",): attrgetter("articles"),
    ("mention_sentences",): attrgetter("sentence_rows"),
}

# Maps each streaming job to its required location arguments and its factory function.
STREAMS: dict[
    type[StreamJob], tuple[Sequence[str], Callable[[CommandContext], StreamJob]]
] = {
    MonitorStream: (
        ["store", "gazetteer", "tone_model"],
        lambda call: MonitorStream(
            call.store(),
            call.dictionary(),
            call.tone_model(),
            call.site(),
            call.name_tagger(),
        ),
    ),
    IngestStream: (["store"], lambda call: IngestStream(call.store(), call.site())),
    EditStream: (["store"], lambda call: EditStream(call.store(), call.site())),
    ExtractStream: (
        ["store", "gazetteer"],
        lambda call: ExtractStream(call.store(), call.dictionary(), call.name_tagger()),
    ),
    ScoreStream: (
        ["store", "tone_model"],
        lambda call: ScoreStream(call.store(), call.tone_model()),
    ),
    NewLinksStream: (
        ["state", "store"],
        lambda call: NewLinksStream(
            call.spark, call.args.state, call.store().articles.read(), call.site()
        ),
    ),
    UrlIndexStream: (
        ["state", "index", "store"],
        lambda call: UrlIndexStream(
            call.spark,
            call.args.state,
            call.args.index,
            call.store().articles.read(),
            call.site(),
        ),
    ),
    WordIndexStream: (
        ["state", "index"],
        lambda call: WordIndexStream(call.spark, call.args.state, call.args.index),
    ),
    FetchLagStream: (
        ["state"],
        lambda call: FetchLagStream(call.spark, call.args.state, call.site()),
    ),
    DocFrequencyStream: (
        ["state"],
        lambda call: DocFrequencyStream(call.spark, call.args.state, call.stop_list()),
    ),
    WindowStream: (
        ["state", "gazetteer"],
        lambda call: WindowStream(call.spark, call.args.state, call.dictionary()),
    ),
    EpisodeStream: (
        ["state", "gazetteer"],
        lambda call: EpisodeStream(call.spark, call.args.state, call.dictionary()),
    ),
    NegativeToneAlertStream: (
        ["state", "gazetteer", "tone_model"],
        lambda call: NegativeToneAlertStream(
            call.spark, call.args.state, call.dictionary(), call.tone_model()
        ),
    ),
}
STREAM_OPTIONS = {
    MonitorStream: ["name_tagger"],
    ExtractStream: ["name_tagger"],
    DocFrequencyStream: ["stop_words"],
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all commands."""
    parser = argparse.ArgumentParser(
        prog="newsloom", description="News monitoring on Spark."
    )
    parser.add_argument("--site", help="JSON file with the site's selectors and labels")
    commands = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str,
        action: Callable[[CommandContext], None],
        *required: str,
        optional: Sequence[str] = (),
    ):
        command = commands.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        command.set_defaults(action=action)
        return _add_location_args(command, required, optional)

    add_command("import", import_tables, "store", optional=["news", "sentences"])
    stage_inputs = ["listings", "pages", "gazetteer", "tone_model", "name_tagger"]
    run_parser = add_command("run", run, "store", optional=stage_inputs)
    run_parser.add_argument("--stage", action="append", choices=STAGE_INPUTS)
    work_parser = add_command("work", work, "store", optional=stage_inputs)
    work_parser.add_argument("stage", choices=STAGE_INPUTS)
    work_parser.add_argument(
        "--patience-seconds",
        type=float,
        default=3600,
        help="how long to wait for other stages",
    )
    add_command("upsert", upsert, "store", "pages")
    add_command(
        "correct",
        correct,
        "store",
        "pages",
        "gazetteer",
        "tone_model",
        optional=["name_tagger"],
    )
    add_command("repair", repair, "store")
    add_command("compact", compact, "store")
    add_command(
        "backfill", backfill, "store", "gazetteer", "mentions", optional=["edits"]
    )
    add_command("train-tone", train_tone, "examples", "tone_model").add_argument(
        "--features", choices=tone.FEATURE_EXTRACTORS, default=tone.WORD_FEATURES.name
    )
    add_command("train-names", train_names, "store", "gazetteer", "name_tagger")
    refresh_parser = add_command(
        "refresh-models", refresh_models, "store", "models", optional=["stop_words"]
    )
    refresh_parser.add_argument("--probe-word", default=train.PROBE_WORD)
    refresh_parser.add_argument(
        "--incremental",
        action="store_true",
        help="teach the last vectors only the new articles",
    )
    training_parsers = refresh_parser, add_command(
        "train-vectors", train_vectors, "store", "models"
    )
    for command in (
        *training_parsers,
        add_command("update-vectors", update_vectors, "store", "models"),
    ):
        command.add_argument("--min-count", type=int, default=SkipGramConfig.min_count)
        command.add_argument("--seed", type=int, default=SkipGramConfig.seed)
    for command in training_parsers:
        command.add_argument(
            "--dimensions", type=int, default=SkipGramConfig.dimensions
        )
    nearest_parser = add_command("nearest", nearest, "index")
    nearest_parser.add_argument("words", nargs="+")
    nearest_parser.add_argument("--neighbors", type=int, default=2)
    add_command("learn-layouts", learn_layouts, "pages", "layouts")
    add_command("recover", recover_articles, "pages", "layouts", "output")
    add_command(
        "publish-models",
        publish_models,
        "store",
        "word_vectors",
        "models",
        optional=["stop_words"],
    )
    add_command("apply-models", apply_models, "store", "models", "output")
    add_command("export", export, "store", "output").add_argument(
        "format", choices=["json", "corpus", "tables"]
    )
    query_parser = add_command("query", query, optional=["output", "keep"])
    query_parser.add_argument("name", choices=catalog(), metavar="name")
    query_parser.add_argument(
        "--tables", required=True, help="folder of <table>.parquet tables"
    )
    query_parser.formatter_class = argparse.RawDescriptionHelpFormatter
    query_docs = (
        f"{name}\n{textwrap.indent(inspect.getdoc(plan), '    ')}"
        for name, plan in catalog().items()
    )
    query_parser.epilog = "\n\n".join(query_docs)

    stream_commands = add_command("stream", stream).add_subparsers(
        required=True, metavar="job"
    )
    for job, (required, make_job) in STREAMS.items():
        command = stream_commands.add_parser(
            job.name.replace("_", "-"), help=job.__doc__.splitlines()[0]
        )
        command.set_defaults(make_job=make_job)
        source_group = command.add_mutually_exclusive_group(required=True)
        source_group.add_argument(
            "--inbox",
            nargs=len(job.inputs),
            help=f"folders of {' and '.join(job.inputs)}",
        )
        if job.inputs in STREAMABLE_TABLES:
            source_group.add_argument(
                "--follow", metavar="STORE", help="take the input from this store"
            )
        command.add_argument("--poll-seconds", type=int, default=POLL_SECONDS)
        command.add_argument(
            "--drain", action="store_true", help="stop when all present files are done"
        )
        command.add_argument("--files-per-batch", type=int)
        command.add_argument(
            "--free-after-seconds", type=float, default=job.free_after_seconds
        )
        _add_location_args(command, required, STREAM_OPTIONS.get(job, []))
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("newsloom").setLevel(logging.INFO)
    args.action(CommandContext(build_session(), args))


def _add_location_args(
    command: argparse.ArgumentParser, required: Sequence[str], optional: Sequence[str]
) -> argparse.ArgumentParser:
    for name in [*required, *optional]:
        command.add_argument(
            f"--{name.replace('_', '-')}",
            required=name in required,
            help=LOCATION_HELP[name],
        )
    return command
