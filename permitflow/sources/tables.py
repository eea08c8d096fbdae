"""Declared schemas of the programme's source tables and a reader for them.

A *root* is a folder holding one Parquet file (or folder) per table, named
``<table>.parquet``.  Jobs that must not depend on the layout they find read
with the declared schema; tolerant jobs read the schema as found.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Party columns shared by applications and vehicle owners.
_PARTY = ("applicant_name string, father_name string, cnic string, contact string, "
          "gender_id int, current_address string")

_ARMS = (
    "id bigint, arms_license_id bigint, licence_uuid string, applicant_id bigint, "
    "applicant_cnic string, applicant_dob date, applicant_gender_id smallint, "
    "applicant_name string, applicant_father_name string, applicant_contact_no string, "
    "service_id int, weapon_type_id int, bore_type_id int, district_id int, "
    "is_id_verified smallint, is_police_verified smallint, is_govt_employee smallint, "
    "is_lea_personnel smallint, is_eligible_by_dc smallint, is_rejected smallint, "
    "is_deficient smallint, is_payment_done smallint, is_printed smallint, "
    "is_application_closed smallint, total_amount float, payment_paid_at timestamp_ntz, "
    "print_completed_at timestamp_ntz, application_created_at timestamp_ntz, "
    "updated_at timestamp_ntz"
)

_DRIVING = (
    "id bigint, licence_no string, holder_cnic string, holder_name string, district_id int, "
    "category string, is_international boolean, is_printed binary, photo_digest binary, "
    "issue_date date, expiry_date date, fee double, remarks string, "
    "created_at timestamp_ntz, updated_at timestamp_ntz"
)

# DDL of every source table, in file column order.
DDL: dict[str, str] = {
    "applications": (
        "id bigint, user_id bigint, application_type_id int, service_id int, "
        "service_type_id int, vehicle_id bigint, district_id int, " + _PARTY + ", "
        "permanent_address string, dob date, application_status int, "
        "created_at timestamp_ntz, updated_at timestamp_ntz"
    ),
    "application_histories": (
        "id bigint, application_id bigint, status_id int, to_department_id int, "
        "to_department_title string, created_at timestamp_ntz, updated_at timestamp_ntz"
    ),
    "vouchers": (
        "id bigint, application_id bigint, total_amount decimal(18,2), payment_date date, "
        "voucher_payment_status string, payment_mode string, payment_nature string, "
        "created_at timestamp_ntz"
    ),
    "owners": (
        "id bigint, vehicle_id bigint, is_current int, " + _PARTY + ", dob date, "
        "permanent_address string"
    ),
    "arms_licences": _ARMS,
    "arms_mirror": _ARMS,
    "driving_licences": _DRIVING,
    "driving_mirror": _DRIVING + ", source_table string",
    "licences": (
        "licence_id bigint, district_name string, license_type string, status string, "
        "licensing_fee decimal(15,2), applied_date date, issued_date date"
    ),
    "districts": (
        "district_id int, title string, province_id int, baseline_apps bigint, "
        "baseline_revenue double, baseline_male_apps bigint, baseline_female_apps bigint"
    ),
    "statuses": "id int, title string",
    "services": (
        "id int, system string, title string, target_apps bigint, target_revenue bigint"
    ),
}

SCHEMAS = DDL


def struct_of(ddl: str) -> StructType:
    """Parse a DDL column list (needs an active session)."""
    return StructType.fromDDL(ddl)

# Tables in the order reports list them.
SOURCE_TABLES = list(DDL)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, declared: bool = True) -> DataFrame:
    """Read one table; with ``declared`` the documented schema is imposed."""
    reader = spark.read
    if declared and name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))


def _hadoop_fs(spark: SparkSession, path: str):
    """(file system, path) through Spark's JVM, on whatever file system the path names."""
    jvm = getattr(getattr(spark, "_sc", None), "_jvm", None)
    if jvm is None:
        raise RuntimeError("file checks need a classic Spark session; a Spark Connect client cannot see the cluster's files")
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _hadoop_fs(spark, path)
    return bool(fs.exists(hpath))


def is_dir(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is an existing folder."""
    fs, hpath = _hadoop_fs(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under a folder."""
    fs, hpath = _hadoop_fs(spark, path)
    return sorted(status.getPath().getName() for status in fs.listStatus(hpath))


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file (replacing one that exists)."""
    fs, hpath = _hadoop_fs(spark, path)
    fs.create(hpath, True).close()


class SourceTables:
    """Lazy accessor: ``SourceTables(spark, root).applications`` etc."""

    def __init__(self, spark: SparkSession, root: str, declared: bool = True):
        self.spark = spark
        self.root = root
        self.declared = declared
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in DDL:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name, self.declared)
        return self._cache[name]

    def get(self, name: str) -> DataFrame:
        return getattr(self, name)
