import corpus_pipeline
from odd_documents import empty_documents, odd_documents


def test_every_stage_takes_odd_and_empty_documents(spark):
    for docs in (odd_documents(spark), empty_documents(spark)):
        for name, stage in corpus_pipeline.STAGES:
            result = stage(spark, docs, "")
            if name != "packing":
                assert result.schema.simpleString() == docs.schema.simpleString()
            result.count()


def test_the_stages_in_turn(spark, sf001):
    packed = corpus_pipeline.run(spark, sf001)
    assert packed.count() > 100 and packed.where("length > 4096").count() == 0
