"""Read annotated constructs from binary SnapGene ``.dna`` files.

A file is a series of packets, each with a type byte, a big-endian length and a payload. Python only extracts the
sequence and features packets; Spark reads the files and parses the feature XML.
"""

import struct

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clonetally.functions.dna import reverse_complement
from clonetally.functions.structs import expand_struct
from clonetally.sources.filesystem import escape_glob_path, scanned_uri
from clonetally.sources.sample_sheet import find_existing_files

# Packet header layout, packet types, and the signature at the start of the first packet.
PACKET_HEADER_FORMAT = ">BI"
SEQUENCE_PACKET = 0
SIGNATURE_PACKET = 9
FEATURES_PACKET = 10
SIGNATURE = b"SnapGene"

FEATURES_XML_SCHEMA = "Feature array<struct<_name: string, _directionality: int, Segment: array<struct<_range: string>>>>"
CONTENT_FIELDS = ("seq", "xml", "fault")
ANCHOR_LABEL = "ANCHOR"


def _parse_snapgene(content: bytes | None) -> dict[str, str]:
    """Extract a file's sequence and feature XML, or return an error code in ``fault``."""
    header_size = struct.calcsize(PACKET_HEADER_FORMAT)
    if (
        not content
        or content[0] != SIGNATURE_PACKET
        or not content.startswith(SIGNATURE, header_size)
    ):
        return {"fault": "wrong_signature"}
    packets, offset = {}, 0
    while offset + header_size <= len(content):
        packet_type, size = struct.unpack_from(PACKET_HEADER_FORMAT, content, offset)
        offset += header_size + size
        packets.setdefault(packet_type, content[offset - size : offset])
    if offset != len(content):
        return {"fault": "cut_packet"}
    try:
        seq = (
            packets[SEQUENCE_PACKET][1:].decode()
            if SEQUENCE_PACKET in packets
            else None
        )
        return {
            "seq": seq,
            "xml": packets.get(FEATURES_PACKET, b"<Features/>").decode(),
        }
    except UnicodeDecodeError:
        return {"fault": "bad_utf8"}


def _annotated_anchor() -> Column:
    """Return the uppercase sequence of the ``marked`` feature on its own strand. It may wrap around the origin."""
    bases_sql = """
        upper(CASE WHEN least(marked.start_pos, marked.end_pos) < 0 THEN NULL
                   WHEN greatest(marked.start_pos, marked.end_pos) > length(seq) THEN NULL
                   WHEN marked.start_pos > marked.end_pos
                        THEN concat(substr(seq, marked.start_pos + 1), left(seq, marked.end_pos))
                   ELSE substr(seq, marked.start_pos + 1, marked.end_pos - marked.start_pos) END)
    """
    return F.when(
        F.expr("marked.strand = '-'"), reverse_complement(F.expr(bases_sql))
    ).otherwise(F.expr(bases_sql))


def decode_constructs(files_df: DataFrame) -> DataFrame:
    """Decode rows of ``construct`` name and file ``content`` into the constructs table, plus a ``fault`` column.

    A multi-segment feature spans all its segments. The ``anchor`` is the last feature labelled ``ANCHOR``.
    If there is none, it is null and the construct's circular reads are not reoriented; see also ``set_anchors``.
    """

    @F.arrow_udf(", ".join(f"{name} string" for name in CONTENT_FIELDS))
    def parse_contents(contents: pa.Array) -> pa.Array:
        struct_type = pa.struct({name: pa.string() for name in CONTENT_FIELDS})
        return pa.array(map(_parse_snapgene, contents.to_pylist()), struct_type)

    features_sql = """
        transform(coalesce(parsed.Feature, array()), f -> struct(
            f._name AS label,
            array_min(transform(f.Segment, s -> try_cast(split_part(s._range, '-', 1) AS int))) - 1 AS start_pos,
            array_max(transform(f.Segment, s -> try_cast(split_part(s._range, '-', 2) AS int))) AS end_pos,
            CASE f._directionality WHEN 1 THEN '+' WHEN 2 THEN '-' END AS strand))
    """
    xml_options = {
        "ignoreSurroundingSpaces": "false",
        "columnNameOfCorruptRecord": "unparsed",
    }
    return (
        files_df.select("construct", expand_struct(parse_contents("content")))
        .withColumn(
            "parsed",
            F.from_xml("xml", f"{FEATURES_XML_SCHEMA}, unparsed string", xml_options),
        )
        .withColumn(
            "fault", F.expr("if(parsed.unparsed IS NULL, fault, 'bad_features')")
        )
        .withColumn("features", F.expr(f"if(fault IS NULL, {features_sql}, NULL)"))
        .withColumn(
            "marked",
            F.expr(
                f"try_element_at(filter(features, f -> f.label = '{ANCHOR_LABEL}'), -1)"
            ),
        )
        .select(
            "construct", "seq", "features", _annotated_anchor().alias("anchor"), "fault"
        )
    )


def set_anchors(constructs_df: DataFrame, anchors_df: DataFrame) -> DataFrame:
    """Override annotated anchors with those in ``anchors_df``, which must have one row per ``construct``."""
    joined_df = constructs_df.join(
        anchors_df.selectExpr("construct", "anchor AS given"), "construct", "left"
    )
    return joined_df.withColumn("anchor", F.coalesce("given", "anchor")).select(
        constructs_df.columns
    )


def read_construct_folder(spark: SparkSession, path: str) -> DataFrame:
    """Recursively decode all ``.dna`` files under a directory, naming each construct after its file."""
    files_df = spark.read.load(
        path, "binaryFile", recursiveFileLookup=True, pathGlobFilter="*.dna"
    )
    return decode_constructs(
        files_df.selectExpr("substring_index(path, '/', -1) AS construct", "content")
    )


def read_sheet_constructs(sheet_df: DataFrame) -> DataFrame:
    """Decode the files listed in a sample sheet's ``construct`` column, skipping missing files."""
    existing_df = find_existing_files(sheet_df.selectExpr("construct AS file_path"))
    paths = [
        escape_glob_path(row.file_path)
        for row in existing_df.dropDuplicates(["uri"]).collect()
    ]
    files_df = sheet_df.sparkSession.read.load(paths, "binaryFile").withColumn(
        "uri", scanned_uri("_metadata.file_path")
    )
    return decode_constructs(
        files_df.join(existing_df, "uri").selectExpr(
            "file_path AS construct", "content"
        )
    )
