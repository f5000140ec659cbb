SELECT * FROM flight WHERE date > (SELECT max(date) - 3 FROM flight)
