SELECT * FROM ingredient_demand
