-- Per-article stand-in lexicon scores.
-- opening: articles
SELECT * FROM scored
