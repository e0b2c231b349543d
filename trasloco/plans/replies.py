"""What became of the requests sent to the target, read from its replies."""

from __future__ import annotations

import json
import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from trasloco.sources.tables import Source

REQUEST = ["RISP_funzione", "RISP_richiesta"]
OUTCOME = ("outcome", "errorcode", "message")

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _no_number(name: str) -> None:
    raise ValueError(f"{name} isn't JSON")


def read_reply(body: str | None) -> dict[str, str | None]:
    """Outcome, error code and message of one reply, which must be a single JSON value.

    Replies nested deeper than Python can follow count as unreadable."""
    try:
        reply = json.loads(body or "", parse_constant=_no_number, parse_int=float)
    except (ValueError, RecursionError):
        return {"outcome": "unreadable"}
    if not isinstance(reply, dict) or reply.get("exception") is None:
        return {"outcome": "done"}
    # half of a surrogate pair can be escaped in JSON but isn't text
    texts = {name: reply[name].encode("utf-16", "surrogatepass").decode("utf-16", "replace")
             for name in ("errorcode", "message") if isinstance(reply.get(name), str)}
    return {"outcome": "error"} | texts


@F.arrow_udf(StructType([StructField(name, StringType()) for name in OUTCOME]))
def _outcome(bodies: pa.Array) -> pa.Array:
    return pa.array([read_reply(body) for body in bodies.to_pylist()], pa.struct([pa.field(name, pa.string()) for name in OUTCOME]))


def last_replies(replies: DataFrame) -> DataFrame:
    """The latest reply to each request, and how many there were."""
    last = F.max(F.struct("RISP_data", "RISP_id", "RISP_corpo"))
    return replies.groupBy(*REQUEST).agg(last.alias("last"), F.count(F.lit(1)).alias("replies")).select(*REQUEST, F.col("last.RISP_corpo").alias("body"), "replies")


def build_request_outcomes(replies: DataFrame) -> DataFrame:
    """One row per request: 'done', 'error' with its code and message, or 'unreadable', by the latest reply."""
    return last_replies(replies).select(*REQUEST, _outcome("body").alias("found"), "replies").select(*REQUEST, "found.*", "replies")


def request_outcomes(spark: SparkSession, source_dir: str) -> DataFrame:
    """What became of every request sent to the target, so that failed ones can be sent again."""
    return build_request_outcomes(Source(spark, source_dir).table("risposta_servizio"))


def requests_to_repeat(outcomes: DataFrame, outbox: DataFrame | None = None) -> DataFrame:
    """The requests that aren't done; with ``outbox``, a table of parameters with the request's number, what to send again."""
    failed = outcomes.where("outcome != 'done'")
    return failed if outbox is None else outbox.join(failed.select(*REQUEST), REQUEST, "left_semi")


def created_ids(replies: DataFrame) -> DataFrame:
    """(RISP_funzione, RISP_richiesta, place, id, name): what the target created, in the order of the request.

    Users and courses come as lists of objects with an id, modules as one object."""
    lists = F.from_json("body", "array<struct<id long, username string, shortname string>>")
    module = F.from_json("body", "struct<moduleid long>")["moduleid"]
    done = last_replies(replies).where(_outcome("body")["outcome"] == "done")
    several = done.where("body LIKE '[%'").select(*REQUEST, F.posexplode(lists).alias("place", "made")).select(
        *REQUEST, "place", F.col("made.id").alias("id"), F.coalesce("made.username", "made.shortname").alias("name"))
    single = done.where("body LIKE '{%'").select(*REQUEST, F.lit(0).alias("place"), module.alias("id"), F.lit(None).cast("string").alias("name"))
    return several.unionByName(single).where("id IS NOT NULL")


def write_load_results(replies: DataFrame, out_dir: str) -> None:
    """Write the requests to send again and the ids of all that was created, as two tables below ``out_dir``."""
    requests_to_repeat(build_request_outcomes(replies)).write.mode("overwrite").parquet(f"{out_dir.rstrip('/')}/to_repeat")
    created_ids(replies).write.mode("overwrite").parquet(f"{out_dir.rstrip('/')}/created")
