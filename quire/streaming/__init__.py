"""Structured Streaming jobs over the request log and the change feed.

Every job reads its table as a file stream in arrival order (many small files at a time),
and hands each micro-batch to ``foreachBatch``, which leaves out rows whose ids are
stored with earlier batches. A batch writes its partial results into its own folder
``<out>/<part>/batch_id=<n>``; replaying a batch after a restart rewrites that same
folder with the same rows, so output is neither lost nor doubled. The final answer is a
batch job over those folders. The checkpoint under ``<out>/checkpoint`` records the
progress; rerunning with the same ``out_dir`` resumes.
"""
