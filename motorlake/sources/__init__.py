from motorlake.sources.tables import SCHEMAS, read_table, table_path
from motorlake.sources.sinks import write_csv, write_parquet, write_partitioned, work_dir

__all__ = ["SCHEMAS", "read_table", "table_path", "write_csv", "write_parquet",
           "write_partitioned", "work_dir"]
