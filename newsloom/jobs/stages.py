"""End-to-end pipeline from raw listings to scored sentences. Stages share data only through the store."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import SparkSession

from newsloom.jobs import analyze, ingest
from newsloom.operators import gazetteer
from newsloom.site_profile import DEFAULT_SITE, SiteProfile
from newsloom.sources.batches import get_published_path
from newsloom.sources.models import load_name_tagger, load_tone_model
from newsloom.sources.scratch import scratch_scope
from newsloom.sources.store import NewsStore
from newsloom.sources.tables import read_table

# Stages in execution order, mapped to the input locations each requires besides the store.
STAGE_INPUTS = {
    "ingest": ("listings", "pages"),
    "extract": ("gazetteer",),
    "score": ("tone_model",),
}


@dataclass(frozen=True)
class Locations:
    """Paths to the store and the stage inputs. Extraction uses `name_tagger` if it is set."""

    store: str
    listings: str | None = None
    pages: str | None = None
    gazetteer: str | None = None
    tone_model: str | None = None
    name_tagger: str | None = None


def run_stages(
    spark: SparkSession,
    locations: Locations,
    stages: Sequence[str] = tuple(STAGE_INPUTS),
    site: SiteProfile = DEFAULT_SITE,
) -> None:
    """Run the given stages once. Each processes all pending rows, including any left by earlier runs."""
    missing = [
        name
        for stage in stages
        for name in STAGE_INPUTS[stage]
        if getattr(locations, name) is None
    ]
    if missing:
        raise ValueError(f"these stages need the location of {', '.join(missing)}")
    store = NewsStore(spark, locations.store)
    with scratch_scope(spark):
        if "ingest" in stages:
            listings = read_table(
                spark, locations.listings, "listing_pages", spread=True
            )
            ingest.ingest_listed_articles(
                store,
                listings,
                read_table(spark, locations.pages, "article_pages", spread=True),
                site,
            )
        if "extract" in stages:
            tagger = (
                load_name_tagger(
                    spark, get_published_path(spark, locations.name_tagger)
                )
                if locations.name_tagger
                else None
            )
            analyze.extract_pending(
                store,
                gazetteer.build_index(
                    read_table(spark, locations.gazetteer, "gazetteer")
                ),
                tagger,
            )
        if "score" in stages:
            analyze.score_pending(
                store,
                load_tone_model(spark, get_published_path(spark, locations.tone_model)),
            )
