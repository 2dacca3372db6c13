SELECT * FROM movements WHERE year = 2026
