"""Run one operator over a corpus: ``python -m changelake.llm JOB CORPUS OUTPUT``."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from changelake.llm import sentence_pieces, token_files
from changelake.llm.corpus import read_benchmark, read_documents, read_tokenizer
from changelake.llm.decontamination import decontaminate
from changelake.llm.extraction import extract_page_texts
from changelake.llm.language_id import identify_page_languages
from changelake.llm.quality import filter_by_quality
from changelake.llm.scoring import language_model_scores
from changelake.llm.sharding import generate_shard_names, write_shards
from changelake.llm.simhash import drop_near_duplicates
from changelake.llm.suffix_dedup import deduplicate_substrings
from changelake.session import build_session, configure_shuffle_partitions

JOBS = {
    "extract": "the main text of each page",
    "identify-languages": "the language of each page",
    "filter-quality": "the documents that pass the quality rules",
    "score": "the bits per byte of each document under a model of the corpus",
    "drop-near-duplicates": "one document of each group of near copies",
    "cut-repeats": "the documents without the passages that earlier ones have",
    "decontaminate": "the documents that copy no benchmark item",
    "encode-pieces": "the SentencePiece ids of each document",
    "write-tokens": "the token ids of all documents as indexed ORC files",
    "write-shards": "the documents in one folder per shard",
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    args = _build_parser().parse_args(argv)
    spark = spark or build_session(args.job)
    corpus_dir = args.corpus
    output_dir = args.output
    configure_shuffle_partitions(spark, corpus_dir)
    match args.job:
        case "extract":
            extract_page_texts(spark, corpus_dir).write.parquet(output_dir)
        case "identify-languages":
            identify_page_languages(spark, corpus_dir).write.parquet(output_dir)
        case "filter-quality":
            filter_by_quality(read_documents(spark, corpus_dir)).write.parquet(
                output_dir
            )
        case "score":
            language_model_scores(spark, corpus_dir).write.parquet(output_dir)
        case "drop-near-duplicates":
            drop_near_duplicates(read_documents(spark, corpus_dir)).write.parquet(
                output_dir
            )
        case "cut-repeats":
            deduplicate_substrings(read_documents(spark, corpus_dir)).write.parquet(
                output_dir
            )
        case "decontaminate":
            benchmark_df = read_benchmark(spark, args.benchmark_dir or corpus_dir)
            decontaminate(
                read_documents(spark, corpus_dir), benchmark_df
            ).write.parquet(output_dir)
        case "encode-pieces":
            model = read_tokenizer(spark, args.tokenizer, args.tokenizer_dir)
            sentence_pieces.tokenize(
                read_documents(spark, corpus_dir), model
            ).write.parquet(output_dir)
        case "write-tokens":
            tokenizer = read_tokenizer(spark, args.tokenizer, args.tokenizer_dir)
            token_files.write_token_files(
                read_documents(spark, corpus_dir), output_dir, tokenizer, args.end_id
            )
        case "write-shards":
            write_shards(
                read_documents(spark, corpus_dir),
                output_dir,
                generate_shard_names(args.shards),
            )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="python -m changelake.llm", description="Prepare text for training."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    jobs = {
        name: subparsers.add_parser(name, help=desc, description=f"Write {desc}.")
        for name, desc in JOBS.items()
    }
    for job in jobs.values():
        job.add_argument(
            "corpus", help="the folder with documents.parquet or pages.parquet"
        )
        job.add_argument("output", help="a folder that doesn't exist yet")
    default_tokenizers = {
        "encode-pieces": sentence_pieces.DEFAULT_MODEL,
        "write-tokens": token_files.DEFAULT_TOKENIZER,
    }
    for name, default in default_tokenizers.items():
        jobs[name].add_argument(
            "--tokenizer",
            default=default,
            help="the file's name (default: %(default)s)",
        )
        jobs[name].add_argument(
            "--tokenizer-dir", help="the file's folder (default: $TOKENIZER_DIR)"
        )
    jobs["write-tokens"].add_argument(
        "--end-id",
        type=int,
        default=token_files.EOS_TOKEN_ID,
        help="the id after each text",
    )
    jobs["write-shards"].add_argument(
        "--shards", type=int, required=True, help="how many there are"
    )
    jobs["decontaminate"].add_argument(
        "--benchmark-dir", help="the folder with benchmark.parquet (default: corpus)"
    )
    return parser


if __name__ == "__main__":
    main()
