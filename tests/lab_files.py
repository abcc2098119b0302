"""Input files as a lab would have them. Their content is made up for the tests."""

import gzip
import struct
from pathlib import Path

from tests.models.reads import reverse_complement

UP = "GTCGACCTGCAGCGTACG"
DN = "AGAGACCTCGTGGACATC"


def make_construct_file(seq: str, features_xml: str) -> bytes:
    """Build a binary SnapGene construct file with an irrelevant packet between the sequence and the features."""
    packets = [
        (9, b"SnapGene\0\1\0\17\0\23"),
        (0, b"\1" + seq.encode()),
        (6, b"\xff<Notes/>"),
        (10, features_xml.encode()),
    ]
    return b"".join(
        struct.pack(">BI", packet_type, len(body)) + body
        for packet_type, body in packets
    )


def write_fastq(path: Path, seqs: list[str]) -> Path:
    content = "".join(
        f"@read{i}\n{seq}\n+\n{'I' * len(seq)}\n" for i, seq in enumerate(seqs)
    ).encode()
    path.write_bytes(gzip.compress(content) if path.suffix == ".gz" else content)
    return path


def write_run_inputs(directory: Path, samples: dict[str, dict[str, int]]) -> Path:
    """Write a construct, paired FASTQ files with each sample's barcodes, and a sample sheet. Return the sheet path."""
    flanks = (("BARCODEUP", "1-18"), ("BARCODEDN", "43-60"))
    features = "".join(
        f'<Feature name="{name}"><Segment range="{span}"/></Feature>'
        for name, span in flanks
    )
    (directory / "vector.dna").write_bytes(
        make_construct_file(UP + "N" * 24 + DN, f"<Features>{features}</Features>")
    )
    lines = ["construct,id,r1,r2"]
    for sample, counts in samples.items():
        fragments = [
            f"TTGA{UP}{barcode}{DN}CCAT"
            for barcode, n in counts.items()
            for _ in range(n)
        ]
        r1_path = write_fastq(
            directory / f"{sample}_R1.fastq.gz",
            [fragment[:-6] for fragment in fragments],
        )
        r2_path = write_fastq(
            directory / f"{sample}_R2.fastq",
            [reverse_complement(fragment[6:]) for fragment in fragments],
        )
        lines.append(f"{directory}/vector.dna,{sample},{r1_path},{r2_path}")
    (directory / "plate.csv").write_text("\r\n".join(lines) + "\r\n")
    return directory / "plate.csv"
