SELECT * FROM airports WHERE {{ is_on_earth }}
