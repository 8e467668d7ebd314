"""Given names by script and gender, by which people are found in texts.

No name is in two lists, and a name's surrogate comes from its own list.
"""

GIVEN_NAMES = {
    "latin, female": """
        Abigail Ada Adela Adele Adelheid Adriana Agata Agatha Agnes Agnieszka Aicha Aida Aileen Aisha Akiko Alana Alba Alejandra
        Aleksandra Alessandra Alessia Alexandra Alexia Alice Alicia Alicja Alina Aline Alisa Alison Allison Alma Alyssa Amalia
        Amanda Amber Amelia Amelie Amina Amira Amy Ana Anastasia Andrea Angela Angelica Angelina Anika Anita Anja Anke Ann Anna
        Annabelle Anne Anneliese Annette Annika Antje Antonella Antonia Anya Aoife April Arianna Ariana Arlene Ashley Asha Astrid Asuncion Audrey
        Aurelie Aurora Ava Ayesha Ayse Barbara Beata Beate Beatrice Beatriz Becky Belen Bernadette Bernice Bertha Bethany Betty
        Beverly Bianca Birgit Birgitta Blanca Bonnie Brandy Brenda Bridget Brigitte Britta Brittany Caitlin Camila Camille
        Candace Carina Carla Carlota Carmen Carol Carole Carolina Caroline Carolyn Carrie Catalina Catarina Caterina Catherine Cathy
        Cecile Cecilia Celeste Celia Celine Chantal Charlene Charlotte Chiara Chloe Christa Christiane Christina Christine Ciara Cindy
        Claire Clara Clarissa Claudia Clementine Colette Colleen Concepcion Connie Consuelo Cora Corinna Corinne Cornelia Courtney
        Cristina Crystal Cynthia Dagmar Daisy Daniela Danielle Daphne Darlene Deborah Debra Deepa Deirdre Delphine Denise Diana Diane
        Dolores Dominika Donna Dora Doris Dorothea Dorothy Dorota Edith Edna Eileen Ekaterina Elaine Eleanor Elena Eleonora Elfriede
        Eliana Elif Elisa Elisabeth Elise Eliza Elizabeth Elke Ella Ellen Elodie Eloise Elsa Elsie Elvira Emilia Emilie Emily Emma
        Emine Encarnacion Erica Erika Erin Esmeralda Esperanza Estelle Esther Ethel Eugenia Eugenie Eva Evelyn Ewa Fabienne Faith Fatima Fatma Federica
        Felicia Felicitas Fernanda Fiona Flavia Florence Frances Francesca Francine Francisca Franziska Freya Frieda Friederike
        Gabriela Gabriella Gabrielle Gail Galina Genevieve Georgia Georgina Geraldine Gertrude Gertrud Ghislaine Gillian Gina Ginevra Giorgia Gisela Giulia
        Gladys Gloria Grace Graciela Greta Gretchen Guadalupe Gudrun Gwendolyn Hana Hanna Hannah Hannelore Harriet Hatice Heather Hedwig
        Heidi Heike Helen Helena Helene Helga Henriette Hildegard Hope Iman Ines Inge Ingeborg Ingrid Irena Irene Irina Iris Irma
        Isabel Isabella Isabelle Isla Ivana Ivy Jackie Jacqueline Jade Jana Jane Janet Janice Janina Jasmin Jasmine Jeanette
        Jeanne Jenna Jennifer Jenny Jessica Jill Joan Joanna Joanne Jocelyn Johanna Josefa Josefina Josephine Joy Joyce Juana Juanita
        Judith Judy Julia Juliana Julie Juliette June Justine Justyna Jutta Karen Karin Karina Karla Karolina Kate Katarina Katarzyna Katharina
        Katherine Kathleen Kathryn Kathy Katie Katja Katrin Kavita Kayla Keiko Kelly Kerstin Khadija Kimberly Kinga Kirsten Kristen Kristin
        Kristina Krystyna Laetitia Laila Lara Latoya Laura Lauren Laurence Layla Lea Leah Leila Lena Leonie Leslie Leticia Lidia Lieselotte
        Lily Lillian Linda Lindsay Lisa Livia Liz Lois Lola Lorena Loretta Lorraine Louisa Louise Lourdes Lucia Luciana Lucie Lucille
        Lucy Ludmila Luisa Luise Lupita Lydia Lynn Mabel Madeleine Madeline Madison Magali Magda Magdalena Maggie Maja Malgorzata Manon Manuela Mara
        Marcella Marcia Margaret Margarita Margaux Margherita Margit Marguerite Maria Mariam Mariana Marianne Maribel Marie Marielle Marilyn Marina Marion
        Marisol Marissa Marjorie Marlene Marta Martha Martina Martine Mary Maryam Mathilde Matilda Maureen Maxine May Mechthild Meera Megan Mei Melanie Melinda
        Melissa Mercedes Meredith Mia Michaela Michelle Michiko Milena Mildred Mina Miranda Mireille Miriam Misty Molly Monica Monika
        Monique Montserrat Muriel Myriam Nadia Nadine Nancy Naomi Natalia Natalie Natasha Nathalie Neha Nicole Nina Noemi Nora Noor Norma
        Nuria Odette Olga Olivia Ophelia Paloma Pamela Patricia Patrizia Paula Paulina Pauline Peggy Penelope Petra Phoebe Phyllis Pilar
        Pooja Priscilla Priya Rachel Ramona Raquel Rebecca Regina Renata Renate Renee Rhonda Ricarda Rita Roberta Rocio Romy Rosa Rosalie Rosalind Rosario
        Rose Rosemarie Rosemary Roswitha Roxanne Ruby Ruth Sabina Sabine Sabrina Sadie Sally Samantha Sandra Sandrine Sara Sarah Saskia Savannah
        Scarlett Selina Serena Shannon Sharon Sheila Shirley Shreya Sibylle Sigrid Silke Silvia Simone Sofia Solange Sonia Sonja Sophia Sophie
        Soledad Stacey Stacy Stefanie Stella Stephanie Sunita Susan Susana Susanne Suzanne Svetlana Svenja Swati Sybille Sylvia Sylvie
        Tamara Tammy Tania Tanja Tanya Tara Tatiana Teresa Thea Theresa Therese Tiffany Tina Tracy Trudy Uma Ursula Ulrike Ute Valentina Valeria
        Valerie Vanessa Vera Veronica Veronika Veronique Vicky Victoria Violet Virginia Virginie Vivian Viviana Wanda Wendy Wilhelmina Wilma Ximena
        Xiomara Yasmin Yasmine Yolanda Yoko Yuki Yvette Yvonne Zainab Zeynep Zoe Zofia Zuzana""",
    "latin, male": """
        Aaron Abdul Abdullah Abel Abraham Achim Adam Adolfo Adrian Adriano Agustin Ahmad Ahmed Aidan Akira Alain Alan Albert Alberto Aldo Alejandro
        Aleksander Alessandro Alexander Alexandre Alexei Alfonso Alfred Alfredo Ali Allen Alois Alvaro Amir Amit Anders Andre Andreas Andres Andrew
        Andrzej Angelo Anil Antoine Anton Antonio Antony Anthony Archibald Ari Armando Armin Arnaud Arne Arnold Art Arthur Arturo Arun Ashok Augustin August Austin Axel Barry Bartosz
        Bastian Baptiste Benedikt Benjamin Benoit Bernard Bernardo Bernd Bernhard Bertrand Bilal Bill Björn Bob Boris Brad Bradley Brandon Brendan
        Brent Brett Brian Bruce Bruno Bryan Burkhard Byron Caleb Calvin Carl Carlo Carlos Carsten Cedric Cesar Chad Charles Chase Chen Chris Christian
        Christoph Christophe Christopher Clarence Claude Claudio Claus Clayton Clemens Clement Clifford Clint Clive Colin Connor Conrad Cornelius Corey Craig Cristian Curtis Cyril
        Dale Damian Damien Dan Daniel Daniele Danny Darren Darryl Dave David Davide Dean Declan Denis Dennis Derek Detlef Devin Dick Didier Diego Dieter Dietmar Dietrich
        Dirk Dmitri Dominic Dominik Dominique Don Donald Douglas Duncan Dustin Dwayne Earl Eckhard Eddie Edgar Edmund Eduardo Edward Edwin Egon Elias Elijah Elliott Emanuel Emil
        Emiliano Emilio Emmanuel Enrico Enrique Enzo Eric Erich Erik Ernest Ernesto Ernst Esteban Ethan Etienne Eugen Eugene Evan Ezekiel Fabian Fabio Fabrice Farid Federico Felipe
        Felix Ferdinand Fernando Filip Finn Florian Floyd Francesco Francis Francisco Franck Franco Francois Frank Franz Fred Frederic Frederick Fritz Gareth Gary Gavin
        Gaston Geoffrey Georg George Georges Gerald Gerard Gerardo Gerd Gerhard Gernot Gilbert Gilles Giovanni Giuseppe Glenn Gonzalo Gordon Graham Grant Greg Gregor Gregory Grzegorz Guido
        Guillaume Guillermo Günter Günther Gustav Gustavo Guy Hamza Hannes Hans Harald Harold Harry Harvey Hartmut Hasan Hassan Hector Heiko Heiner Heinrich Heinz Helmut Hendrik Henri Henrik Henry Herbert
        Hermann Hernan Hiroshi Holger Horst Howard Hubert Hugh Hugo Humberto Hussein Ian Ibrahim Ignacio Igor Ilya Imran Ingo Isaac Isaiah Ismael Ivan Jack Jackson Jacob Jacques Jaime Jakob Jakub
        Jamal James Jan Jared Jason Javier Jeff Jeffrey Jens Jeremy Jerome Jerry Jesse Jesus Jim Jimmy Joachim Joao Joaquin Jochen Joe Joel Johann Johannes John Johnny Jon
        Jonas Jonathan Jorge Jose Josef Joseph Joshua Josue Juan Juergen Jules Julian Julien Julio Julius Justin Jürgen Kai Karl Karsten Kaspar Keith Ken Kenji Kenneth Kenta Kevin Khaled Kiran Klaus Konrad
        Konstantin Krzysztof Kurt Kyle Lance Larry Lars Laurent Lawrence Leandro Lee Leif Leo Leon Leonard Leonardo Leonhard Leopold Leroy Levi Lewis Liam Lincoln Linus Lionel Lloyd Loic Lorenz Lorenzo Lothar Louis Luc Luca
        Lucas Luciano Ludovic Ludwig Luigi Luis Luiz Lukas Luke Lutz Łukasz Maciej Magnus Mahmoud Malcolm Manfred Manuel Marc Marcel Marcello Marcelo Marcin Marco Marcos Marcus Marek Mario Mark Markus Marshall
        Martin Marvin Massimo Mateo Mateusz Mathias Mathieu Matt Matteo Matthew Matthias Matthieu Maurice Mauricio Mauro Max Maxim Maxime Maximilian Mehdi Mehmet Melvin Michael Michal Michel Miguel Mihai Mikael Mike
        Mikhail Milan Milton Mitchell Mohamed Mohammad Mohammed Mohan Moritz Moses Muhammad Murat Mustafa Nathan Nathaniel Neil Nelson Nicholas Nick Nicolas Niels Nigel Nikhil Niklas Nikolai Nikolaus Nils Noah
        Norbert Norman Octavio Olaf Ole Oleg Oliver Olivier Omar Orlando Oscar Oskar Osvaldo Otto Owen Pablo Paolo Pascal Patrice Patrick Paul Paulo Pavel Pawel Pedro Per Perry Peter Phil Philip Philipp Philippe
        Phillip Pierre Pietro Piotr Quentin Rafael Rainer Raj Rajesh Ralf Ralph Ramesh Ramon Randall Randy Raphael Rashid Raul Ravi Ray Raymond Reinhard Reinhold Remy Rene Reuben Ricardo Riccardo Richard Rick
        Ricky Rob Robert Roberto Rocco Rodney Rodrigo Roger Rohit Roland Rolf Roman Romain Ron Ronald Rory Ross Roy Ruben Rudolf Rudolph Rupert Russell Rüdiger Ryan Said Salim Salvador Salvatore Samir Samuel Sanjay Santiago Scott
        Sean Sebastian Sebastien Seth Serge Sergei Sergio Shane Shaun Shawn Siegfried Silvio Simon Spencer Stanislaw Stanley Stefan Stefano Stephan Stephane Stephen Steve Steven Stuart Sunil Suresh Sven Takashi Takeshi Tarek
        Ted Terrence Theo Theodor Theodore Thibault Thierry Thomas Thorsten Tiago Till Tim Timothy Tobias Todd Tom Tomas Tomasz Tommy Tony Torsten Travis Trevor Tristan Tyler Tyrone Udo Ulf Ulrich Umberto Uwe
        Valentin Vernon Vicente Victor Vijay Viktor Vikram Vincent Vincenzo Vinod Vladimir Volker Wade Waldemar Walter Warren Wayne Werner Wesley Wilfried Wilhelm Will Willem William Willy Wojciech Wolfgang Xavier Yann Yannick
        Yusuf Yves Yuri Zachary Zbigniew""",
    "latin, either": """
        Alex Ariel Avery Bailey Blake Cameron Casey Charlie Dana Drew Eden Elliot Emerson Finley Gabriel Harper Hayden Jamie Jean Jordan
        Jody Kim Kris Logan Lou Luan Marley Morgan Nicola Nikita Noel Parker Pat Peyton Quinn Reese Remi Riley Robin Rowan Sacha Sam Sasha Sascha
        Sidney Skyler Sydney Taylor Terry Toni Tracey Wei""",
    "cyrillic, female": """
        Александра Алена Алина Алиса Алла Анастасия Ангелина Анна Антонина Валентина Валерия Варвара Василиса Вера Вероника Виктория Галина
        Дарья Диана Евгения Екатерина Елена Елизавета Жанна Зинаида Зоя Инна Ирина Карина Катя Кристина Ксения Лариса Лидия Любовь Людмила Маргарита
        Марина Мария Маша Милана Надежда Наталия Наталья Наташа Нина Оксана Олеся Ольга Полина Раиса Регина Римма Светлана Снежана София Софья Таисия Тамара Таня
        Татьяна Ульяна Юлия Яна""",
    "cyrillic, male": """
        Александр Алексей Анатолий Андрей Антон Аркадий Арсений Артем Артём Артур Богдан Борис Вадим Валентин Валерий Василий Виктор Виталий Владимир
        Владислав Всеволод Вячеслав Геннадий Георгий Герман Глеб Григорий Даниил Денис Дмитрий Евгений Егор Иван Игорь Илья Кирилл Константин Лев Леонид Максим
        Марк Матвей Михаил Никита Николай Олег Павел Петр Пётр Роман Руслан Савелий Святослав Семен Семён Сергей Станислав Степан Тарас Тимофей Тимур Федор Фёдор Эдуард Юрий
        Ярослав""",
    "greek, female": """
        Αγγελική Αθηνά Αικατερίνη Αλεξάνδρα Αναστασία Άννα Αντωνία Βασιλική Γεωργία Δέσποινα Δήμητρα Ειρήνη Ελένη Ελευθερία Ευαγγελία
        Ευγενία Ζωή Ιωάννα Κατερίνα Κωνσταντίνα Μαρία Μαρίνα Νίκη Όλγα Παναγιώτα Παρασκευή Σοφία Σταυρούλα Φωτεινή Χριστίνα""",
    "greek, male": """
        Αθανάσιος Αλέξανδρος Αναστάσιος Ανδρέας Αντώνης Απόστολος Βασίλης Γεώργιος Γιάννης Γιώργος Δημήτρης Δημήτριος Ευάγγελος
        Ηλίας Θανάσης Θεόδωρος Ιωάννης Κώστας Κωνσταντίνος Λευτέρης Μανώλης Μιχάλης Νικόλαος Νίκος Παναγιώτης Παύλος Πέτρος Σπύρος Σταύρος Στέλιος Χρήστος""",
}

#: Given names that are also ordinary words, months or places. Alone they are no sign of a person.
ALSO_WORDS = set("""
    Amber April Art August Aurora Austin Bill Bailey Carolina Chase Charlotte Crystal Dale Daisy Dean Dick Don Drew Earl Eden Esperanza Faith Florence
    Georgia Grace Grant Guy Harper Hope Iris Ivy Jackson Jade Jesus Jordan Joy June Lance Lee Lincoln Logan Lou Lourdes Madison Mark Marshall May Melvin
    Mercedes Milan Misty Nelson Norma Orlando Parker Pat Per Perry Pilar Ray Regina Rob Roman Rosa Rosario Rose Rowan Ruby Said Salvador Santiago Savannah Scarlett
    Soledad Sydney Till Victoria Violet Virginia Wade Warren Will Max
    Вера Надежда Любовь Лев Роман Марк Παρασκευή Νίκη Ζωή Ειρήνη""".split())
