-- uses: core_summary, stream_hour_release
SELECT * FROM core_summary SEMI JOIN stream_hour_release USING (source_hour)
