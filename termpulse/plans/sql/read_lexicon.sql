-- include: lexicon
SELECT word, score, line_no FROM lexicon
