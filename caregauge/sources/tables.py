"""The input tables and their declared schemas."""

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from caregauge.operators.partitions import ensure_parallelism

_EXPORT_SCHEMA = (
    "file_id bigint, county_id bigint, survey_year int, report_kind string, file_name string, "
    "downloaded_at timestamp_ntz, file_text string"
)
SCHEMAS = {
    "place_observations": (
        "obs_id bigint, state_name string, place_name string, measure_name string, data_value double, "
        "value_type string, data_year int, low_limit double, high_limit double, population bigint, "
        "footnote string, loaded_at timestamp_ntz"
    ),
    "observation_files": "delivery_id bigint, file_name string, delivered_at timestamp_ntz, file_text string",
    "measure_catalog": "measure_name string, category string, target_value double",
    "measure_directions": "measure_name string, better string",
    "counties": "county_id bigint, county_name string, state_name string",
    "county_places": "county_id bigint, place_name string",
    "manual_rows": (
        "entry_id bigint, county_id bigint, category string, measure_name string, "
        "local_avg double, state_avg double, national_avg double, target_value double"
    ),
    "report_files": _EXPORT_SCHEMA,
    "portal_exports": _EXPORT_SCHEMA,
    "kpi_rows": (
        "kpi_id bigint, county_id bigint, category string, measure_name string, "
        "local_avg double, state_avg double, national_avg double, target_value double, progress double"
    ),
    "sheet_files": "upload_id bigint, county_id bigint, uploaded_at timestamp_ntz, file_text string",
    "dashboard_sessions": (
        "session_id bigint, county_id bigint, opened_at timestamp_ntz, "
        "view_filter string, sort_col int, sort_desc boolean, page_no int"
    ),
    "cell_edits": (
        "edit_id bigint, session_id bigint, view_filter string, view_row int, col_index int, "
        "raw_value string, edited_at timestamp_ntz, received_at timestamp_ntz"
    ),
}
# Schema of a report export that has not yet been classified by county, year and kind.
DOWNLOAD_SCHEMA = (
    "file_id bigint, file_name string, downloaded_at timestamp_ntz, file_text string"
)


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing from a stored table or has a different type."""


@dataclass(frozen=True)
class Tables:
    """Reader for a directory of input tables, each a Parquet file or directory named ``<table>.parquet``.

    A declared column that is missing from the data is read as null. With ``checked``, it raises an error instead.
    """

    spark: SparkSession
    folder: str
    checked: bool = False

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read a table using its declared schema."""
        if self.checked:
            self.check(name)
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def check(self, *names: str) -> None:
        """Raise :class:`SchemaMismatchError` if any declared column is missing or has the wrong type."""
        errors = []
        for name in names:
            stored_types = dict(self.spark.read.parquet(self.path(name)).dtypes)
            for field in StructType.fromDDL(SCHEMAS[name]):
                expected_type = field.dataType.simpleString()
                actual_type = stored_types.get(field.name, "absent")
                if actual_type != expected_type:
                    errors.append(
                        f"{name}.{field.name} is {actual_type}, not {expected_type}"
                    )
        if errors:
            raise SchemaMismatchError("; ".join(errors))

    @property
    def observations(self) -> DataFrame:
        return self.read("place_observations")

    @property
    def deliveries(self) -> DataFrame:
        return ensure_parallelism(self.read("observation_files"), "delivery_id")

    @property
    def catalog(self) -> DataFrame:
        return self.read("measure_catalog")

    @property
    def directions(self) -> DataFrame:
        return self.read("measure_directions")

    @property
    def counties(self) -> DataFrame:
        return self.read("counties")

    @property
    def county_places(self) -> DataFrame:
        return self.read("county_places")

    @property
    def manual_rows(self) -> DataFrame:
        return self.read("manual_rows")

    @property
    def exports(self) -> DataFrame:
        return ensure_parallelism(self.read("report_files"), "file_id")

    @property
    def portal_exports(self) -> DataFrame:
        return ensure_parallelism(self.read("portal_exports"), "file_id")

    @property
    def downloads(self) -> DataFrame:
        return self.exports.select(StructType.fromDDL(DOWNLOAD_SCHEMA).names)

    @property
    def sheets(self) -> DataFrame:
        """The KPI sheets, read with their stored schema because two of the columns are optional."""
        return self.spark.read.parquet(self.path("kpi_rows"))

    @property
    def uploads(self) -> DataFrame:
        return ensure_parallelism(self.read("sheet_files"), "upload_id")

    @property
    def sessions(self) -> DataFrame:
        return self.read("dashboard_sessions")

    @property
    def edits(self) -> DataFrame:
        return self.read("cell_edits")


def create_inline_table(
    spark: SparkSession, rows: Sequence[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from literal rows. Using Arrow inlines them in the plan and avoids a Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    columns = {
        name: [row[index] for row in rows]
        for index, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type)
