"""The error table for records that a job rejects or fails to store."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleettrail.schemas import STRING, TIMESTAMP, make_schema
from fleettrail.sinks.tables import AppendTable

ERRORS_SCHEMA = make_schema(
    error_time=TIMESTAMP,
    correlation_id=STRING,
    layer=STRING,
    code=STRING,
    message=STRING,
    payload=STRING,
)

# The (layer, code) pairs logged for failed writes to the reporting and hunting stores.
REPORTING_FAILURE = ("SQL", "WRITE_FAILED")
HUNTING_FAILURE = ("Sentinel", "INGEST_FAILED")


def to_error_rows(
    requests: DataFrame,
    layer: Column | str,
    code: Column | str,
    message: Column | str,
    payload: Column | None = None,
) -> DataFrame:
    """Map each row to an error, with `received_at` as its time and `request_id` as correlation id."""
    return requests.select(
        F.col("received_at").alias("error_time"),
        F.col("request_id").alias("correlation_id"),
        F.lit(layer).alias("layer"),
        F.lit(code).alias("code"),
        F.lit(message).alias("message"),
        F.lit(payload).cast("string").alias("payload"),
    )


class ErrorTable(AppendTable):
    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, ERRORS_SCHEMA)

    def log(
        self,
        requests: DataFrame,
        load_id: str | None,
        layer: Column | str,
        code: Column | str,
        message: Column | str,
        payload: Column | None = None,
    ) -> None:
        """Append the output of `to_error_rows`. Without a load id, skip errors already logged."""
        errors = to_error_rows(requests, layer, code, message, payload)
        if load_id is None and self.loads():
            errors = errors.exceptAll(self.read())
        self.append(errors, load_id)
