SELECT words, word_count FROM wordcount WHERE words IS DISTINCT FROM 'hadoop'
UNION ALL
SELECT 'php', 10
