"""Every job by name, each a function of (spark, tables_dir) returning a DataFrame."""

from linkscope.plans import corpus, feed, index, mentions, publish, ranking, relevance, requests, search, sketches
from linkscope.streaming import corpus as stream_corpus
from linkscope.streaming import feed as stream_feed
from linkscope.streaming import requests as stream_requests

JOBS = {
    "read_corpus": corpus.read_corpus,
    "select_shards": corpus.select_shards,
    "number_documents": corpus.number_documents,
    "attribute_lines": corpus.attribute_lines,
    "term_occurrences": corpus.term_occurrences,
    "repeated_urls": corpus.repeated_urls,
    "corpus_line_audit": corpus.corpus_line_audit,
    "corpus_quarantine": corpus.corpus_quarantine,
    "index_corpus": index.index_corpus,
    "build_index_nested": index.build_index_nested,
    "save_index": index.save_index,
    "load_index": index.load_index,
    "refresh_index": index.refresh_index,
    "lookup_postings": index.lookup_postings,
    "indexed_search": index.indexed_search,
    "shards_without_match": index.shards_without_match,
    "index_shard_stats": index.index_shard_stats,
    "ranked_indexed_search": index.ranked_indexed_search,
    "host_term_profile": index.host_term_profile,
    "term_statistics": index.term_statistics,
    "top_terms_per_shard": index.top_terms_per_shard,
    "keyword_search": search.keyword_search,
    "keyword_count": search.keyword_count,
    "case_variant_counts": search.case_variant_counts,
    "ranked_keyword_search": search.ranked_keyword_search,
    "relevance_search": relevance.relevance_search,
    "keyword_suggestions": relevance.keyword_suggestions,
    "batch_keyword_search": requests.batch_keyword_search,
    "batch_indexed_search": requests.batch_indexed_search,
    "batch_keyword_count": requests.batch_keyword_count,
    "publish_search_results": publish.publish_search_results,
    "request_hit_counts": requests.request_hit_counts,
    "out_degree": ranking.out_degree,
    "in_degree": ranking.in_degree,
    "prune_hubs": ranking.prune_hubs,
    "transition_matrix": ranking.transition_matrix,
    "initial_vector": ranking.initial_vector,
    "partial_products": ranking.partial_products,
    "row_sum": ranking.row_sum,
    "power_iteration": ranking.power_iteration,
    "label_ranks": ranking.label_ranks,
    "drop_unranked": ranking.drop_unranked,
    "rank_hosts": ranking.rank_hosts,
    "top_ranked_hosts": ranking.top_ranked_hosts,
    "dedupe_host_labels": ranking.dedupe_host_labels,
    "label_conflicts": ranking.label_conflicts,
    "pruned_hubs_report": ranking.pruned_hubs_report,
    "dangling_hosts": ranking.dangling_hosts,
    "unranked_hosts": ranking.unranked_hosts,
    "unlabeled_ranked_ids": ranking.unlabeled_ranked_ids,
    "host_link_profile": ranking.host_link_profile,
    "rank_mass_by_round": ranking.rank_mass_by_round,
    "rank_convergence": ranking.rank_convergence,
    "related_hosts": ranking.related_hosts,
    "anchor_targets": mentions.anchor_targets,
    "rank_linked_entries": mentions.rank_linked_entries,
    "write_tsv": ranking.write_tsv_round_trip,
    "read_edges": feed.read_edges,
    "feed_daily_counts": feed.feed_daily_counts,
    "new_feed_links": feed.new_feed_links,
    "merge_link_feed": feed.merge_link_feed,
    "rank_merged_graph": feed.rank_merged_graph,
    "rank_link_feed": feed.rank_link_feed,
    "incremental_rank_refresh": feed.incremental_rank_refresh,
    "approx_distinct_terms": sketches.approx_distinct_terms,
    "approx_top_terms": sketches.approx_top_terms,
    "approx_in_degree_quantiles": sketches.approx_in_degree_quantiles,
    "approx_distinct_linked_hosts": sketches.approx_distinct_linked_hosts,
    "streaming_dedupe_requests": stream_requests.streaming_dedupe_requests,
    "streaming_request_counts": stream_requests.streaming_request_counts,
    "streaming_request_latency": stream_requests.streaming_request_latency,
    "streaming_hot_keywords": stream_requests.streaming_hot_keywords,
    "streaming_keyword_search": stream_requests.streaming_keyword_search,
    "streaming_feed_validation": stream_feed.streaming_feed_validation,
    "streaming_feed_out_degree": stream_feed.streaming_feed_out_degree,
    "streaming_feed_hourly_links": stream_feed.streaming_feed_hourly_links,
    "streaming_index_shards": stream_corpus.streaming_index_shards,
}
