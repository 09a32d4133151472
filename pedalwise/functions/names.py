"""French name lists used to draw consistent fake names.

The lists are this project's own. A value's seed picks an entry by position, so changing a list
changes every fake name: treat the lists as versioned data.
"""

# French family names, in alphabetical order.
LAST_NAMES: tuple[str, ...] = (
    "Arnaud", "Aubert", "Barbier", "Baron", "Benoit", "Bertin", "Blanc", "Bonnet", "Boucher",
    "Bourgeois", "Brun", "Caron", "Carpentier", "Charpentier", "Chevalier", "Clement", "Colin",
    "Collet", "Denis", "Deschamps", "Dumas", "Dupont", "Dupuis", "Durand", "Faure", "Fleury",
    "Fontaine", "Fournier", "Garnier", "Gauthier", "Gerard", "Girard", "Guillot", "Hamon",
    "Henry", "Hubert", "Jacob", "Joly", "Lacroix", "Lambert", "Laurent", "Leblanc", "Lebrun",
    "Leclerc", "Lecomte", "Lefort", "Legrand", "Lemaire", "Lemoine", "Leroy", "Lucas", "Marchal",
    "Marchand", "Marie", "Martel", "Masson", "Mathieu", "Mercier", "Meunier", "Meyer", "Michaud",
    "Morel", "Moulin", "Muller", "Nicolas", "Noel", "Olivier", "Paris", "Perrin", "Picard",
    "Poirier", "Prevost", "Renard", "Renaud", "Rey", "Riviere", "Robin", "Roche", "Rolland",
    "Rousseau", "Roux", "Royer", "Schmitt", "Simon", "Tessier", "Vasseur", "Vidal", "Vincent",
)

# French given names, in alphabetical order.
FIRST_NAMES: tuple[str, ...] = (
    "Adele", "Adrien", "Agathe", "Alain", "Alice", "Amandine", "Anais", "Antoine", "Arthur",
    "Aurore", "Baptiste", "Bernard", "Camille", "Capucine", "Cecile", "Charlotte", "Christophe",
    "Claire", "Clement", "Colette", "Damien", "Denise", "Dominique", "Edith", "Elise", "Emile",
    "Emma", "Etienne", "Fabien", "Florence", "Francois", "Gabriel", "Gaspard", "Genevieve",
    "Guillaume", "Helene", "Hugo", "Ines", "Isabelle", "Jacques", "Jeanne", "Jerome", "Josephine",
    "Julie", "Julien", "Laure", "Leon", "Lea", "Louis", "Louise", "Lucie", "Manon", "Marc",
    "Margaux", "Marius", "Mathilde", "Maxime", "Michel", "Nathalie", "Nicolas", "Noemie",
    "Odile", "Olivier", "Pascal", "Pauline", "Philippe", "Quentin", "Raphael", "Remi", "Romain",
    "Sabine", "Simone", "Sophie", "Suzanne", "Sylvie", "Theo", "Thomas", "Valentin", "Victor",
    "Yves",
)
