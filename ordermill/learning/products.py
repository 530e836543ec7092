"""Imputing missing product categories from name, weight and length."""

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, concat_ws, floor, lit, log2, right

from ordermill.models.cleaning import filter_unique_keys
from ordermill.sources.scratch import materialize

# With feature hashing, model size depends on the number of categories but not on the vocabulary size.
NUM_HASH_FEATURES = 2**15
SMOOTHING = 0.01
HOLDOUT_ID_SUFFIXES = ("0", "1", "2")
# A token is a word or a size bucket tag such as #weight9.
TOKEN_PATTERN = r"#\w+|[\p{L}\p{M}]+"


def impute_categories(
    products: DataFrame, holdout_id_suffixes: tuple[str, ...] = HOLDOUT_ID_SUFFIXES
) -> DataFrame:
    """Return a naive Bayes `predicted_category` for each uncategorised product, excluding duplicated product ids.

    Products whose id ends in one of `holdout_id_suffixes` are held out from training and also scored, so
    accuracy can be evaluated against their `known_category`.
    """
    known_category = col("known_category")
    product_texts = filter_unique_keys(products, "product_id").select(
        "product_id",
        col("product_category_name").alias("known_category"),
        _build_feature_text().alias("text"),
    )
    tokenizer = RegexTokenizer(
        inputCol="text", outputCol="terms", pattern=TOKEN_PATTERN, gaps=False
    )
    examples = materialize(tokenizer.transform(product_texts).drop("text"))
    is_training = known_category.isNotNull() & ~right("product_id", lit(1)).isin(
        list(holdout_id_suffixes)
    )
    train_df = examples.filter(is_training)
    scoring_df = examples.filter(~is_training)
    if train_df.isEmpty():
        return scoring_df.select(
            "product_id",
            known_category,
            lit(None).cast("string").alias("predicted_category"),
        )

    hashing_tf = HashingTF(
        inputCol="terms",
        outputCol="features",
        numFeatures=NUM_HASH_FEATURES,
        binary=True,
    )
    indexer = StringIndexer(
        inputCol="known_category", outputCol="label", stringOrderType="alphabetAsc"
    ).fit(train_df)
    decoder = IndexToString(
        inputCol="prediction", outputCol="predicted_category", labels=indexer.labels
    )
    model = Pipeline(stages=[hashing_tf, NaiveBayes(smoothing=SMOOTHING), decoder]).fit(
        indexer.transform(train_df)
    )
    return model.transform(scoring_df).select(
        "product_id", known_category, "predicted_category"
    )


def _build_feature_text() -> Column:
    """Concatenate the product name with log2 bucket tags for weight and length."""
    columns_by_tag = {"#weight": "product_weight_g", "#length": "product_length_cm"}
    tags = [
        concat(lit(tag), floor(log2(column)).cast("string"))
        for tag, column in columns_by_tag.items()
    ]
    return concat_ws(" ", "product_name", *tags)
