"""Jobs that convert tables to CSR bundles and read them back."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, regexp_extract

from edgeloom.functions.columns import union_all
from edgeloom.model import CSR_ENDS, ENDS, MANIFEST_FILE, POSITION, Graph
from edgeloom.operators import edges as edge_operators
from edgeloom.operators.audit import complete_keys
from edgeloom.operators.encode import (
    CsrGraph,
    build_node_space,
    compute_row_pointers,
    count_table_rows,
    to_csr,
)
from edgeloom.plans.dataset import (
    SOCIAL_ENDPOINTS,
    build_follow_graph,
    read_follow_tables,
    output_folder,
    read_table,
    read_social_graph,
    social_manifest_file,
    table_path,
    rename_position_column,
)
from edgeloom.session import literal_table, run_concurrently
from edgeloom.sinks.bundle import convert, start_conversion, write_csr
from edgeloom.sinks.catalog import ensure_database, register_tables, save_tables
from edgeloom.sources.bundle import scan
from edgeloom.sources.tables import Database, load_catalog_graph, read_endpoints
from edgeloom.storage import files
from edgeloom.storage.scratch import frees_scratch

FOLLOWS_ONLY = {"node_table": "nodes_user", "edge_table": "edges_follows"}


@frees_scratch
def convert_typed_graph(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Convert all node and edge types into one directed bundle and return one row per array element."""
    manifest_path = social_manifest_file(spark, data_dir)
    bundle = convert(
        spark, data_dir, output_folder(spark, out_dir), manifest_path, directed=True
    )
    array_names = [
        f"{array}_{edge_type}"
        for edge_type in bundle.endpoints
        for array in ("indptr", "indices")
    ]
    arrays = {
        name: table.df for name, table in zip(array_names, bundle.ordered(*array_names))
    }
    arrays |= {f"mapping_{name}": bundle.mapping(name) for name in bundle.node_types}
    metadata = [
        str(value).lower()
        for value in (bundle.n_nodes, bundle.n_edges, bundle.directed)
    ]
    arrays["metadata"] = literal_table(
        spark, enumerate(metadata), "pos bigint, value string"
    )
    return union_all(
        array.select(lit(name), array[0], array[1].cast("string")).toDF(
            "array_name", "pos", "value"
        )
        for name, array in arrays.items()
    )


@frees_scratch
def convert_undirected_graph(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each follow edge in both directions with its properties and return the bundle's entries."""
    bundle = convert(
        spark, data_dir, output_folder(spark, out_dir), SOCIAL_ENDPOINTS, **FOLLOWS_ONLY
    )
    return rename_position_column(bundle.entries("follows"))


@frees_scratch
def convert_with_edge_limit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, limit: int = 50_000
) -> DataFrame:
    """Build a sample bundle with all nodes and at most ``limit`` edges, and return its entries."""
    bundle = write_csr(
        to_csr(read_social_graph(spark, data_dir), limit=limit),
        output_folder(spark, out_dir),
    )
    entries = run_concurrently(
        spark, [partial(bundle.entries, name) for name in bundle.endpoints]
    )
    return union_all(
        rename_position_column(table).select(
            lit(name).alias("edge_type"), "pos", *CSR_ENDS
        )
        for name, table in zip(bundle.endpoints, entries)
    )


@frees_scratch
def convert_fallback_endpoints(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Convert ``follows`` and ``livesin`` without the city table and report which fell back to user endpoints."""
    users, follows = read_follow_tables(spark, data_dir)
    edges = {
        "follows": follows,
        "livesin": read_table(spark, data_dir, "edges_livesin"),
    }
    declared_endpoints = read_endpoints(spark, social_manifest_file(spark, data_dir))
    csr = to_csr(Graph({"user": users}, edges, declared_endpoints), directed=True)
    bundle = write_csr(csr, output_folder(spark, out_dir))

    def summarize_edge_type(name: str) -> DataFrame:
        from_type, to_type = bundle.endpoints[name]
        return union_all(
            [bundle.table(f"indptr_{name}"), bundle.table(f"indices_{name}")]
        ).agg(
            lit(name).alias("edge_type"),
            lit(from_type).alias("from_type"),
            lit(to_type).alias("to_type"),
            lit(csr.edges[name].endpoints.fell_back).alias("fell_back"),
            count("ptr").alias("n_pointers"),
            count("target").alias("n_entries"),
        )

    return union_all(
        run_concurrently(spark, [partial(summarize_edge_type, name) for name in edges])
    )


@frees_scratch
def convert_text_keyed_edges(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Convert ``likes``, whose targets are topic slugs, and return the entries with their slug and properties."""
    social_graph = read_social_graph(spark, data_dir)
    nodes = {name: social_graph.nodes[name] for name in ("user", "topic")}
    graph = Graph(
        nodes,
        {"likes": social_graph.edges["likes"]},
        social_graph.endpoints,
        directed=True,
    )
    entries = rename_position_column(
        write_csr(to_csr(graph), output_folder(spark, out_dir)).keyed_entries("likes")
    )
    return entries.select(
        "pos", *CSR_ENDS, col("target").alias("slug"), "liked_on", "stars", "note"
    )


def _register_source_tables(
    spark: SparkSession, data_dir: str, database: str, folder: str
) -> None:
    source = files.join(*files.split(spark, data_dir))
    ensure_database(spark, database, folder)
    register_tables(
        spark,
        database,
        {
            name: table_path(source, name)
            for name in read_social_graph(spark, source).tables()
        },
    )


@frees_scratch
def convert_to_catalog_tables(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    database: str = "social",
) -> DataFrame:
    """Register the source tables in ``database``, convert them to ``{database}_csr``, and return output row counts."""
    folder = output_folder(spark, out_dir)
    _register_source_tables(spark, data_dir, database, folder)
    csr = to_csr(load_catalog_graph(spark, database, SOCIAL_ENDPOINTS), directed=True)
    return count_table_rows(save_tables(csr, f"{database}_csr", folder))


@frees_scratch
def convert_database_to_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    database: str = "network",
) -> DataFrame:
    """Convert ``database`` to ``{database}_csr`` and a single file per table in one call; return the files' rows."""
    folder = output_folder(spark, out_dir)
    _register_source_tables(spark, data_dir, database, folder)
    options = {
        "directed": True,
        "single_file": True,
        "target_database": f"{database}_csr",
    }
    bundle = convert(
        spark,
        Database(database),
        files.join(folder, f"{database}_csr"),
        SOCIAL_ENDPOINTS,
        **options,
    )

    def select_file_values(name: str, df: DataFrame) -> DataFrame:
        value_col = df[2 if name.startswith(("mapping", "metadata")) else 1]
        return df.select(
            lit(files.base_name(bundle.paths[name])), POSITION, value_col.cast("string")
        )

    tables = [
        select_file_values(name, table.df)
        for name, table in zip(bundle.paths, bundle.ordered(*bundle.paths))
    ]
    return union_all(table.toDF("file_name", "pos", "value") for table in tables)


@frees_scratch
def convert_resume_after_stop(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tables_before_stop: int = 3,
) -> DataFrame:
    """Simulate an interrupted directed conversion, resume it, and summarize each node's adjacency slice."""
    convert_args = (spark, data_dir, output_folder(spark, out_dir), SOCIAL_ENDPOINTS)
    interrupted_run = start_conversion(*convert_args, directed=True, **FOLLOWS_ONLY)
    interrupted_run.stage(interrupted_run.tables[:tables_before_stop])
    slices = convert(*convert_args, directed=True, **FOLLOWS_ONLY).slices("follows")
    return slices.select(
        "csr_index", "original_node_id", "ptr_start", "degree", "target_sum"
    )


@frees_scratch
def publish_bundle_manifest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Publish the ``social_csr`` bundle for a graph database to mount and return its manifest statements."""
    folder = output_folder(spark, out_dir, "social_csr")
    write_csr(
        to_csr(read_social_graph(spark, data_dir)),
        folder,
        "social",
        single_file=single_file,
    )
    statements = spark.read.text(files.join(folder, MANIFEST_FILE)).toDF("statement")
    return statements.select(
        regexp_extract("statement", r"TABLE (\w+)", 1).alias("type_name"), "statement"
    )


@frees_scratch
def convert_relational_graph(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Convert line items into a directed supplier-to-part bundle and return its entries."""
    supplies = read_table(spark, data_dir, "lineitem").select(
        "l_suppkey", "l_partkey", "l_quantity"
    )
    graph = Graph(
        {name: read_table(spark, data_dir, name) for name in ("supplier", "part")},
        {"supplies": supplies.toDF("source", "target", "quantity")},
        {"supplies": ("supplier", "part")},
        directed=True,
    )
    return rename_position_column(
        write_csr(to_csr(graph), output_folder(spark, out_dir)).entries("supplies")
    )


@frees_scratch
def convert_without_loss(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write every edge with non-null endpoints exactly once and return the node and indices table row counts.

    Nodes are added for missing keys, duplicate keys are deduplicated, and self-loops are kept.
    """
    csr = to_csr(complete_keys(read_social_graph(spark, data_dir)), self_loops="keep")
    bundle = write_csr(csr, output_folder(spark, out_dir))
    return count_table_rows(
        {
            name: bundle.table(name)
            for name in bundle.paths
            if name.startswith(("nodes", "indices"))
        }
    )


@frees_scratch
def scan_bundle_edges(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Round-trip a conversion for validation: write the bundle, then rebuild every edge table from its files alone."""
    folder = output_folder(spark, out_dir)
    write_csr(to_csr(read_social_graph(spark, data_dir)), folder, "social")
    edges = scan(spark, folder, "social").graph.edges
    return union_all(
        edges[name]
        .select(lit(name).alias("edge_type"), "*")
        .withColumn("target", col("target").cast("string"))
        for name in SOCIAL_ENDPOINTS
    )


@frees_scratch
def scan_bundle_nodes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, parts: int = 4
) -> DataFrame:
    """Write the users to at least ``parts`` files and read each row back with its position and mapped key."""
    csr = CsrGraph(
        spark,
        {"user": build_node_space(read_table(spark, data_dir, "nodes_user"))},
        {},
        directed=True,
    )
    bundle = write_csr(
        csr,
        output_folder(spark, out_dir),
        rows_per_file=-(-csr.nodes["user"].mapping().rows // parts),
    )
    stored_users = rename_position_column(bundle.nodes("user")).drop("attrs")
    return stored_users.join(
        bundle.mapping("user").toDF("pos", "mapped_id"), "pos", "left"
    )


@frees_scratch
def assign_dense_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a CSR index to each row of every node table without building arrays. Keys are returned as strings."""
    csr = to_csr(read_social_graph(spark, data_dir))
    mappings = run_concurrently(
        spark, [partial(csr.mapping, name) for name in csr.nodes]
    )
    return union_all(
        mapping.select(
            lit(name).alias("node_type"),
            "csr_index",
            col("original_node_id").cast("string"),
        )
        for name, mapping in zip(csr.nodes, mappings)
    )


@frees_scratch
def encode_typed_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edges of every type as unsorted index pairs, for tools that expect coordinate (COO) format."""
    graph = read_social_graph(spark, data_dir)
    csr = to_csr(
        replace(
            graph,
            edges={name: edges.select(*ENDS) for name, edges in graph.edges.items()},
        )
    )
    entries = run_concurrently(
        spark, [partial(csr.entries, name) for name in csr.edges]
    )
    return union_all(
        table.select(lit(name).alias("edge_type"), *CSR_ENDS)
        for name, table in zip(csr.edges, entries)
    )


@frees_scratch
def symmetrize_edge_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return follow edges in both directions, excluding self-loops, for tools that only support directed edges."""
    return edge_operators.symmetrize(
        edge_operators.drop_self_loops(read_table(spark, data_dir, "edges_follows"))
    )


@frees_scratch
def build_row_pointers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user row's CSR index, degree, and start and end offsets in the undirected adjacency array."""
    users, follows = read_follow_tables(spark, data_dir)
    csr = to_csr(build_follow_graph(users, follows.select(*ENDS), directed=False))
    pointers = compute_row_pointers(csr.entries("follows"), csr.source_count("follows"))
    return (
        csr.mapping("user")
        .join(pointers, "csr_index")
        .withColumn("ptr_end", col("ptr_start") + col("degree"))
    )


@frees_scratch
def sort_edge_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign positions to the raw follow edges in canonical order: by original IDs, then by properties."""
    return rename_position_column(
        edge_operators.sort_edge_list(read_table(spark, data_dir, "edges_follows"))
    )
