"""Predefined graph queries over the tables in an input directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threadloom.graph import cores, groups, structure, trees
from threadloom.graph.network import AuthorGraph, build_reply_network
from threadloom.graph.pagerank import pagerank
from threadloom.sources.tables import read_comments, read_forum, read_table


def reply_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reply graph as a table of parent-to-comment edges."""
    return trees.reply_edges(read_comments(spark, data_dir))


def reply_depths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each comment's root, depth and reply chain status."""
    return trees.reply_depths(*read_forum(spark, data_dir))


def reply_subtree_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each comment's child count, descendant count and subtree height."""
    return trees.compute_subtree_sizes(read_comments(spark, data_dir))


def reply_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected components, including fragments orphaned by missing comments."""
    return trees.find_components(*read_forum(spark, data_dir))


def author_reply_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return author-to-author edges with reply counts and first and last reply times."""
    return build_reply_network(*read_forum(spark, data_dir))


def author_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each author's PageRank, weighted by reply count."""
    return pagerank(AuthorGraph(*read_forum(spark, data_dir)))


def author_core_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each author's degree and k-core number."""
    return cores.core_numbers(AuthorGraph(*read_forum(spark, data_dir)))


def author_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each author's triangle count and local clustering coefficient."""
    return structure.count_triangles(AuthorGraph(*read_forum(spark, data_dir)))


def author_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reachable author's distance from the nearest of the ``study_authors``."""
    sources = read_table(spark, data_dir, "study_authors")
    return structure.reach(AuthorGraph(*read_forum(spark, data_dir)), sources)


def author_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each author's community, detected with the Louvain method."""
    return groups.detect_author_groups(AuthorGraph(*read_forum(spark, data_dir)))
