SELECT region, year, magnitude FROM accepted
