"""Standing jobs on Structured Streaming: sources, stateful transforms and sinks.

Every job keeps its state and progress in a checkpoint folder, so a restart
neither loses nor repeats output. File sinks are exactly-once; ``foreachBatch``
writers put each micro-batch in a folder named by its batch id and overwrite
it on replay, which makes them idempotent too.
"""
