"""Registry of jobs that run on a directory of tables, keyed by job name."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from corpuslens.plans import (
    analysis,
    classifiers,
    convergence,
    corpus,
    features,
    incremental,
    ingest,
    language,
    lexicon,
    preparation,
    ratings,
    scoring,
    sentiment,
    study,
    text,
    topics,
    word_topics,
)
from corpuslens.streaming import counts as live_counts
from corpuslens.streaming import exports as live_exports
from corpuslens.streaming import topics as live_topics

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    job.__name__: job
    for job in (
        study.sentiment_report,
        study.class_distribution,
        study.sentiment_topic_study,
        analysis.schemaless_csv_analysis,
        ingest.csv_ingest,
        ingest.csv_quarantine,
        ingest.csv_file_audit,
        ingest.csv_schema_inference,
        preparation.preview_rows,
        preparation.missing_profile,
        preparation.drop_incomplete,
        preparation.stage_counts,
        preparation.running_max,
        preparation.train_test_split,
        preparation.split_class_balance,
        corpus.labelled_corpus,
        language.detect_language,
        language.language_profiles,
        language.detect_language_ngrams,
        language.filter_language,
        language.language_holdout,
        language.language_agreement,
        language.language_confusion,
        sentiment.sentiment_polarity,
        sentiment.sentiment_labels,
        sentiment.lexicon_usage,
        lexicon.lexicon_coverage,
        lexicon.lexicon_expansion,
        sentiment.sentiment_by_day,
        sentiment.sentiment_by_place,
        sentiment.sentiment_by_author,
        sentiment.sentiment_by_hashtag,
        sentiment.sentiment_term_relevance,
        sentiment.approx_polarity_quantiles,
        ratings.label_metrics,
        ratings.overall_metrics,
        ratings.roc_curve,
        ratings.roc_auc,
        ratings.approx_roc_auc,
        ratings.compare_scorers,
        text.clean_text,
        text.tokenize,
        text.remove_stopwords,
        text.word_tokens,
        text.vocabulary,
        text.word_cloud_terms,
        text.word_cloud_phrases,
        text.document_keywords,
        text.approx_top_terms,
        text.approx_vocabulary_size,
        features.hashed_tf,
        features.count_vectors,
        features.idf_weights,
        features.bucket_terms,
        features.tfidf_features,
        topics.topic_discovery,
        topics.topic_distribution,
        topics.dominant_topic,
        topics.top_documents,
        topics.topic_trend,
        topics.topic_sentiment,
        topics.assemble_features,
        convergence.topic_convergence,
        word_topics.count_topics,
        word_topics.topic_count_search,
        word_topics.topic_explorer,
        word_topics.best_topic_explorer,
        word_topics.term_saliency,
        word_topics.topic_map,
        word_topics.topic_map_layout,
        classifiers.baseline_classifier,
        classifiers.classifier_predictions,
        classifiers.cross_validation_scores,
        classifiers.tuned_classifier,
        classifiers.tuned_roc_curve,
        classifiers.topic_enhanced_classifier,
        classifiers.tuned_topic_classifier,
        classifiers.compare_models,
        classifiers.classifier_weights,
        scoring.score_new_exports,
        scoring.rated_sentiment_classifier,
        incremental.labelled_upsert,
        incremental.idf_refresh,
        live_exports.stream_labelled_exports,
        live_counts.stream_hourly_sentiment,
        live_counts.stream_daily_terms,
        live_counts.stream_classifier_monitor,
        live_topics.stream_topic_update,
    )
}
