"""Chat messages with tool calls: linked, ordered, validated and written as canonical JSON."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsloom.llm.stored import stored

_TYPES = {"string": str, "number": (int, float), "integer": int, "boolean": bool, "object": dict, "array": list,
          "null": type(None)}


def schema_error(value, schema: dict, at: str = "") -> str | None:
    """The first way in which ``value`` breaks a JSON schema (type, enum, required, properties, items)."""
    kinds = schema.get("type", [])
    kinds = [kinds] if isinstance(kinds, str) else kinds
    if kinds and not any(isinstance(value, _TYPES[k]) and not (isinstance(value, bool) and k in ("number", "integer"))
                         for k in kinds):
        return f"{at or '/'}: not of type {' or '.join(kinds)}"
    if "enum" in schema and value not in schema["enum"]:
        return f"{at or '/'}: not an allowed value"
    if isinstance(value, dict):
        known = schema.get("properties", {})
        for name in schema.get("required", []):
            if name not in value:
                return f"{at}/{name}: missing"
        for name in sorted(value):
            if name not in known and schema.get("additionalProperties") is False:
                return f"{at}/{name}: unknown"
            if name in known and (error := schema_error(value[name], known[name], f"{at}/{name}")):
                return error
    if isinstance(value, list) and "items" in schema:
        return next(filter(None, (schema_error(x, schema["items"], f"{at}/{i}") for i, x in enumerate(value))), None)
    return None


def canonical(value) -> str:
    """JSON with sorted keys, no spare white space and characters as they are."""
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False)


def _written(batches: Iterator[pa.RecordBatch], schemas: dict[str, dict]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        errors, messages = [], []
        for row in batch.select(["role", "text", "call_id", "tool", "arguments", "state"]).to_pylist():
            error, message = None, {"role": row["role"], "content": row["text"]}
            if row["call_id"] is not None:
                message["call_id"] = row["call_id"]
            if row["tool"] is not None:
                try:
                    given = json.loads(row["arguments"] or "{}")
                    canonical({"arguments": given}).encode()  # fails on what JSON or UTF-8 cannot write
                    schema = schemas.get(row["tool"])
                    error = "unknown tool" if schema is None else schema_error(given, schema)
                except (ValueError, RecursionError):
                    given, error = row["arguments"], "arguments are not JSON"
                message |= {"tool": row["tool"], "arguments": given}
            errors.append(error)
            messages.append(canonical(message))
        yield pa.record_batch([*(batch.column(c) for c in ("conv_id", "turn", "place", "depth", "part", "state")),
                               pa.array(errors, pa.string()), pa.array(messages, pa.string())],
                              names=["conv_id", "turn", "place", "depth", "part", "state", "error", "message"])


def link_tool_calls(messages: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """Every message as canonical JSON with its place in the conversation.

    ``messages`` has ``conv_id``, ``turn``, ``role``, ``text``, ``call_id``, ``tool``, ``arguments`` (JSON) and
    ``needs`` (identifiers of calls whose results the arguments use).  A row with a ``tool`` is a call, one with
    a ``call_id`` alone is a result, and any other is a plain message.

    Sorted by ``place``, ``depth``, ``part`` and ``turn``, a result follows its call and a call follows the results it needs,
    wherever they stood.  ``state`` is ``message``, ``linked``, ``unanswered`` (call without a result), ``orphan``
    (result without a call), ``repeated`` (identifier used before) or ``cyclic`` (a call that waits for itself, or for one that does).
    ``error`` tells why the arguments break the tool's schema.  Needed calls that don't exist are ignored.

    Arguments that are not JSON, or hold numbers beyond doubles or broken characters, have an ``error`` and stay as
    text; null ones are an empty object.  Rows with a null ``conv_id``, ``turn`` or identifier are linked to nothing.
    Rows that repeat each give a message, other columns are ignored, and an empty table gives no rows.

    Each round of ordering settles the calls whose needs are settled, so rounds follow the longest chain.
    """
    names = ["conv_id", "turn", "role", "text", "call_id", "tool", "arguments", "needs"]
    rows = messages.select(*names).withColumn(
        "part", F.when(F.col("tool").isNotNull(), 0).when(F.col("call_id").isNotNull(), 1))
    key = ["conv_id", "call_id"]
    ids = rows.where("part is not null and conv_id is not null and call_id is not null and turn is not null")
    firsts = stored(ids.groupBy(*key).agg(
        F.min(F.when(F.col("part") == 0, F.col("turn"))).alias("call_turn"),
        F.min(F.when(F.col("part") == 1, F.col("turn"))).alias("result_turn"),
        F.min_by("needs", F.when(F.col("part") == 0, F.col("turn"))).alias("needs")), "call-ids")
    calls = firsts.where("call_turn is not null")
    needs = calls.select(*key, "call_turn", F.explode(F.array_distinct("needs")).alias("need"))
    known = calls.select("conv_id", F.col("call_id").alias("need"))
    needs = stored(needs.join(known, ["conv_id", "need"]), "call-needs")
    done = stored(calls.join(needs, key, "left_anti")
                  .select(*key, F.col("call_turn").alias("place"), F.lit(0).alias("depth")), "settled-calls")
    waiting = needs
    while not waiting.isEmpty():
        ready = done.select("conv_id", F.col("call_id").alias("need"), F.struct("place", "depth").alias("after"))
        new = stored(waiting.join(ready, ["conv_id", "need"], "left").groupBy(*key, "call_turn")
                     .agg(F.max("after").alias("after"), F.count("*").alias("n"), F.count("after").alias("met"))
                     .where("n = met")
                     .select(*key, F.greatest("call_turn", "after.place").alias("place"),
                             F.when(F.col("call_turn") > F.col("after.place"), 0)
                             .otherwise(F.col("after.depth") + 1).alias("depth")), "settled-calls")
        if new.isEmpty():
            break
        done = stored(done.union(new), "settled-calls")
        waiting = stored(waiting.join(new, key, "left_anti"), "waiting-calls")
    order = stored(firsts.drop("needs").join(done, key, "left"), "call-order")
    own = F.when(F.col("part") == 0, F.col("call_turn")).otherwise(F.col("result_turn"))
    state = (F.when(F.col("part").isNull(), "message").when(own.isNull() | (own != F.col("turn")), "repeated")
             .when(F.col("call_turn").isNull(), "orphan").when(F.col("place").isNull(), "cyclic")
             .when(F.col("result_turn").isNull(), "unanswered").otherwise("linked"))
    placed = (rows.join(order, key, "left").withColumn("state", state)
              .withColumn("moved", F.col("state").isin("linked", "unanswered"))
              .withColumn("place", F.when(F.col("moved"), F.col("place")).otherwise(F.col("turn")).cast("long"))
              .withColumn("depth", F.when(F.col("moved"), F.col("depth")).otherwise(0).cast("int"))
              .withColumn("part", F.coalesce("part", F.lit(0)).cast("int"))
              .select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", "text", "call_id", "tool",
                      "arguments", "place", "depth", "part", "state"))
    return placed.mapInArrow(lambda b: _written(b, schemas), "conv_id long, turn long, place long, depth int, "
                                                             "part int, state string, error string, message string")
