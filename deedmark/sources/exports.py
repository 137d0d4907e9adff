"""Load workbooks exported as CSV files into the `sheets` and `sheet_rows` landing tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deedmark.operators.lookup import LookupTable
from deedmark.sources.schemas import TABLE_SCHEMAS, UNNAMED_PREFIX
from deedmark.sources.storage import (
    checkpoint_dataframe,
    require_path,
    require_path_absent,
)
from deedmark.sources.tables import create_table, table_path

# Maps the headers published by the city to the official column names.
PUBLISHED_HEADINGS = {
    "N° do Cadastro (SQL)": "cadastre_no",
    "Nome do Logradouro": "street",
    "Número": "street_no",
    "Complemento": "complement",
    "Bairro": "district",
    "Referência": "landmark",
    "CEP": "cep",
    "Natureza de Transação": "nature",
    "Valor de Transação (declarado pelo contribuinte)": "declared_value",
    "Data de Transação": "deal_date",
    "Valor Venal de Referência": "ref_value",
    "Proporção Transmitida (%)": "share_pct",
    "Valor Venal de Referência (proporcional)": "ref_value_share",
    "Base de Cálculo adotada": "tax_base",
    "Tipo de Financiamento": "financing_type",
    "Valor Financiado": "financed_value",
    "Cartório de Registro": "registry_office",
    "Matrícula do Imóvel": "registry_no",
    "Situação do SQL": "cadastre_status",
    "Área do Terreno (m2)": "land_area",
    "Testada (m)": "frontage",
    "Fração Ideal": "ideal_fraction",
    "Área Construída (m2)": "built_area",
    "Uso (IPTU)": "use_code",
    "Descrição do uso (IPTU)": "use_desc",
    "Padrão (IPTU)": "pattern_code",
    "Descrição do padrão (IPTU)": "pattern_desc",
    "ACC (IPTU)": "built_year",
}


def _column_name(heading: Column, position: Column) -> Column:
    header_map = F.map_from_arrays(
        F.lit(list(PUBLISHED_HEADINGS)), F.lit(list(PUBLISHED_HEADINGS.values()))
    )
    fallback_name = F.concat(F.lit(UNNAMED_PREFIX), position.cast("string"))
    return F.coalesce(F.try_element_at(header_map, heading), heading, fallback_name)


def _read_records(spark: SparkSession, path_glob: str, separator: str) -> DataFrame:
    """Read each line as a cell array padded to a common length, with row IDs that increase within a file split."""
    separator_count = F.length("value") - F.length(F.replace("value", F.lit(separator)))
    max_columns = (
        spark.read.text(path_glob).agg(F.max(separator_count)).first()[0] or 0
    ) + 1
    schema = ", ".join(f"cell_{position} string" for position in range(max_columns))
    raw_df = spark.read.csv(path_glob, schema, sep=separator, escape='"')
    non_null_positions = [
        F.when(F.col(cell).isNotNull(), pos)
        for pos, cell in enumerate(raw_df.columns, start=1)
    ]
    # The path is a URI, so escape literal plus signs to keep them from being decoded as spaces.
    path_parts = F.split(
        F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B"))), "/"
    )
    workbook = F.element_at(path_parts, -2)
    file_name = F.element_at(path_parts, -1)
    return raw_df.select(
        F.xxhash64(workbook, file_name).alias("sheet_id"),
        F.xxhash64(workbook).alias("workbook_id"),
        F.col("_metadata.file_modification_time")
        .cast("timestamp_ntz")
        .alias("published_at"),
        F.regexp_replace(file_name, r"\.csv\z", "").alias("sheet_name"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.monotonically_increasing_id().alias("sheet_row_id"),
        F.array(*raw_df.columns).alias("cells"),
        F.coalesce(*reversed(non_null_positions), F.lit(0)).alias("filled_width"),
    )


def land_csv_files(
    spark: SparkSession, source_dir: str, data_dir: str, separator: str = ","
) -> DataFrame:
    """Load `<workbook>/<sheet>.csv` files into the `sheets` and `sheet_rows` tables.

    Files are UTF-8 with a header line followed by one record per line. The city's headers are mapped
    to the official column names and empty headers get placeholder names; all others are validated
    during ingestion. A file's modification time is used as its publication time. Neither table may
    already exist in `data_dir`. Returns the `sheets` table.
    """
    require_path(spark, source_dir, "folder of exported workbooks")
    for table in ("sheets", "sheet_rows"):
        require_path_absent(spark, table_path(data_dir, table))
    records = checkpoint_dataframe(
        _read_records(spark, f"{source_dir}/*/*.csv", separator)
    )
    layouts = records.groupBy("sheet_id").agg(
        F.min(F.when(F.col("split_start") == 0, F.col("sheet_row_id"))).alias(
            "header_id"
        ),
        F.max("filled_width").alias("width"),
    )
    trimmed = (
        LookupTable.of(layouts)
        .join_to(records, ["sheet_id"])
        .withColumn("cells", F.slice("cells", 1, "width"))
    )
    is_header = F.col("sheet_row_id") == F.col("header_id")
    sheets = trimmed.filter(is_header).withColumn(
        "header", F.transform("cells", _column_name)
    )
    create_table(
        trimmed.filter(~is_header).select(*TABLE_SCHEMAS["sheet_rows"]),
        table_path(data_dir, "sheet_rows"),
    )
    return create_table(
        sheets.select(*TABLE_SCHEMAS["sheets"]).hint("rebalance"),
        table_path(data_dir, "sheets"),
    )
