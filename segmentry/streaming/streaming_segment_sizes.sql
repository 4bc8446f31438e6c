-- uses: archived_sizes
SELECT * FROM archived_sizes
