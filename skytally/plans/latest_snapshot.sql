SELECT * FROM flight QUALIFY rank() OVER (ORDER BY date DESC, hour DESC) = 1
