"""Live jobs that look back: what happened at a place in the days before each record.

Two kinds of records arrive, in any order and as late as they like: marks, which
are looked back to, and subjects, which look back.  Every batch is first added to
the records kept beside the stream's progress.  Records meet by place and stretch
of ``reach`` days.  A subject belongs to its own stretch; a mark also visits the
next one, so each stretch knows all marks that its subjects can reach, and a busy
place is spread over many tasks.  A batch compares only the stretches that its
records visit.  A record that arrives late changes the subjects after it, whose
corrected rows are published with that batch.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citylens.functions.columns import normalise
from citylens.schema import ADDRESS_COLUMNS, DOB_TABLE, HOUSING_TABLE
from citylens.streaming.jobs import read_feed, run_stream, stream_job

DAY = 86_400_000_000
ALERT_DAYS, ALERT_COUNT = 30, 3
SITE_DAYS = 90

_FOUND = "place string, id long, time long, recent long, latest long, label string"


def look_back(records: DataFrame, days: int, number: int = 0) -> DataFrame:
    """Subjects with at least one mark at their place in the ``days`` before them, if batch ``number`` changes them.

    ``records`` has place, time (microseconds), id, label, is_mark, is_subject
    and the batch that each record came with.  A mark counts if it is not after
    the subject and less than ``days`` before it; a record that is both counts
    for itself.  Returns place, id, time, recent (marks counted) and the latest
    mark's id and label, the greatest id of equally late ones.
    """
    reach = days * DAY
    own = F.floor(F.col("time") / reach)
    stretches = F.explode(F.when(F.col("is_mark"), F.array(own, own + 1)).otherwise(F.array(own)))
    visits = (records.withColumn("is_new", F.col("batch") == number).withColumn("stretch", stretches)
              .withColumn("is_subject", F.col("is_subject") & (F.col("stretch") == own)))
    if number:
        visited = visits.where("is_new").select("place", "stretch").distinct()
        visits = visits.join(visited, ["place", "stretch"], "left_semi")
    # Both frames only ever grow along a stretch, so a busy one takes a single pass.
    line = Window.partitionBy("place", "stretch").orderBy("time")
    so_far = line.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    too_old = line.rangeBetween(Window.unboundedPreceding, -reach)

    def in_reach(marks: Column) -> Column:
        return F.count_if(marks).over(so_far) - F.count_if(marks).over(too_old)

    mark = F.when(F.col("is_mark"), F.struct("time", "id", "label"))
    return (visits.select("place", "id", "time", "is_subject", "is_new", in_reach(F.col("is_mark")).alias("recent"),
                          in_reach(F.col("is_mark") & F.col("is_new")).alias("_late"), F.max(mark).over(so_far).alias("_mark"))
            .where(F.col("is_subject") & (F.col("recent") > 0) & (F.col("is_new") | (F.col("_late") > 0)))
            .select("place", "id", "time", "recent", F.col("_mark.id").alias("latest"), "_mark.label"))


def _publish_updates(arriving: DataFrame, days: int, published: str, checkpoint: str) -> None:
    """Write the rows that each batch changes to a folder of its own; a batch that runs again replaces it."""
    spark, kept = arriving.sparkSession, f"{checkpoint}/records"

    def publish(batch: DataFrame, number: int) -> None:
        batch.write.mode("overwrite").parquet(f"{kept}/batch={number}")
        records = spark.read.schema(batch.schema).parquet(kept).where(F.col("batch") <= number)
        first, last = records.where(F.col("batch") == number).agg(F.min("time"), F.max("time")).first()
        if first is not None:
            near = F.col("time").between(first - 2 * days * DAY, last + 2 * days * DAY)
            look_back(records.where(near), days, number).write.mode("overwrite").parquet(f"{published}/batch={number}")

    run_stream(arriving.writeStream.foreachBatch(publish), checkpoint)


def _current(spark: SparkSession, published: str) -> DataFrame:
    """The latest row of each subject."""
    try:
        updates = spark.read.parquet(published)
    except AnalysisException:  # nothing has arrived yet
        return spark.createDataFrame([], _FOUND)
    row = F.struct(*[c for c in updates.columns if c not in ("batch", "id")])
    return updates.groupBy("id").agg(F.max_by(row, "batch").alias("_row")).select("id", "_row.*")


def hazard_alerts_stream(spark: SparkSession, feed: str, published: str, checkpoint: str,
                         files_per_batch: int | None = None) -> DataFrame:
    """Class C violations that are at least the third at their building within 30 days."""
    building = F.col("buildingid")
    hazardous = (read_feed(spark, feed, HOUSING_TABLE, files_per_batch)
                 .where((F.col("class") == "C") & F.col("inspectiondate").isNotNull() & (building != "0"))
                 .select(building.alias("place"), F.unix_micros("inspectiondate").alias("time"),
                         F.col("violationid").alias("id"), F.lit(None).cast("string").alias("label"),
                         F.lit(True).alias("is_mark"), F.lit(True).alias("is_subject")))
    _publish_updates(hazardous, ALERT_DAYS, published, checkpoint)
    return _current(spark, published).where(F.col("recent") >= ALERT_COUNT).select(
        F.col("id").alias("violationid"), F.col("place").alias("buildingid"),
        F.timestamp_micros("time").alias("inspectiondate"), "recent")


def housing_after_construction_stream(spark: SparkSession, feed: str, published: str, checkpoint: str,
                                      files_per_batch: int | None = None) -> DataFrame:
    """Housing violations that follow a construction violation at their address within 90 days."""
    def records(table: str, time: str, number: str, kind, is_mark: bool) -> DataFrame:
        house, street = (normalise(c) for c in ADDRESS_COLUMNS[table])
        # The length keeps (1, 2 MAIN) and (12, MAIN) apart.
        place = F.concat(F.char_length(house), F.lit(" "), house, F.lit(" "), street)
        return (read_feed(spark, feed, table, files_per_batch)
                .select(place.alias("place"), F.unix_micros(time).alias("time"), F.col(number).alias("id"),
                        kind.alias("label"), F.lit(is_mark).alias("is_mark"), F.lit(not is_mark).alias("is_subject"))
                .where("place is not null and time is not null"))

    arriving = records(DOB_TABLE, "issue_date", "isn_dob_bis_viol", F.col("violation_type"), True).unionByName(
        records(HOUSING_TABLE, "inspectiondate", "violationid", F.lit(None).cast("string"), False))
    _publish_updates(arriving, SITE_DAYS, published, checkpoint)
    return _current(spark, published).select(
        F.col("id").alias("violationid"), F.col("recent").alias("preceding"), "latest", F.col("label").alias("type"))


stream_hazard_alerts = stream_job(hazard_alerts_stream, "stream_hazard_alerts")
stream_housing_after_construction = stream_job(housing_after_construction_stream, "stream_housing_after_construction")


# Reference SQL (DuckDB dialect) for the final state after a whole feed.

HAZARD_ALERTS_SQL = """
WITH c AS (SELECT violationid AS id, buildingid AS b, inspectiondate AS t FROM housing_violations
           WHERE class = 'C' AND inspectiondate IS NOT NULL AND buildingid <> '0')
SELECT c.id AS violationid, c.b AS buildingid, c.t AS inspectiondate, COUNT(*) AS recent
FROM c JOIN c AS e ON c.b = e.b AND e.t <= c.t AND e.t > c.t - INTERVAL 720 HOUR
GROUP BY ALL HAVING COUNT(*) >= 3
"""

HOUSING_AFTER_CONSTRUCTION_SQL = """
WITH sites AS (SELECT *, upper(trim(house_number, ' ')) AS h, upper(trim(street, ' ')) AS s FROM dob_violations),
homes AS (SELECT *, upper(trim(housenumber, ' ')) AS h, upper(trim(streetname, ' ')) AS s FROM housing_violations)
SELECT violationid, COUNT(*) AS preceding, max_by(isn_dob_bis_viol, (issue_date, isn_dob_bis_viol)) AS latest,
       max_by(struct_pack(v := violation_type), (issue_date, isn_dob_bis_viol)).v AS type
FROM homes JOIN sites USING (h, s)
WHERE issue_date <= inspectiondate AND inspectiondate < issue_date + INTERVAL 2160 HOUR
GROUP BY violationid
"""
