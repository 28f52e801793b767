"""Column expressions shared by the operators. All but the PDF reader run inside the JVM."""

from regwatch.functions.parsing import (
    basename,
    bulk_file_line,
    day_first_date,
    iso_date,
    json_bool,
    json_int,
)

__all__ = ["basename", "bulk_file_line", "day_first_date", "iso_date", "json_bool", "json_int"]
